"""Column expressions for strings and paths."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    col,
    lit,
    nullif,
    regexp_replace,
    replace,
    split,
    substring_index,
    try_element_at,
)

# All Unicode whitespace characters (the highest is U+3000). Plain `trim` strips only spaces.
WHITESPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))

# The ampersand must come first to avoid double-escaping the other entities.
HTML_ENTITIES = (
    ("&", "&amp;"),
    ("<", "&lt;"),
    (">", "&gt;"),
    ('"', "&quot;"),
    ("'", "&#x27;"),
)

UNKNOWN = "unknown"


def null_if_empty(text: Column | str) -> Column:
    """Replace an empty string with null."""
    return nullif(text, lit(""))


def strip_to_null(text: Column | str) -> Column:
    """Strip leading and trailing whitespace, returning null if the result is empty."""
    return null_if_empty(btrim(text, lit(WHITESPACE)))


def or_default(value: Column | str, default: str | int | bool) -> Column:
    """Replace null with a literal default."""
    return coalesce(value, lit(default))


def or_unknown(text: Column | str) -> Column:
    """Replace null with `UNKNOWN`, the label that reports use to group missing values."""
    return or_default(text, UNKNOWN)


def replace_each(text: Column | str, replacements: Iterable[tuple[str, str]]) -> Column:
    """Apply literal substring replacements in order."""
    result = col(text) if isinstance(text, str) else text
    for old, new in replacements:
        result = replace(result, lit(old), lit(new))
    return result


def escape_html(text: Column | str) -> Column:
    """Escape text for use in HTML content and attribute values."""
    return replace_each(text, HTML_ENTITIES)


def path_segment(path: Column | str, position: int) -> Column:
    """Return a '/'-separated segment (1-based, negative from the end); null if out of range."""
    return try_element_at(split(path, "/"), lit(position))


def strip_extension(path: Column | str) -> Column:
    """Remove the last file extension from a path."""
    return regexp_replace(path, r"\.[^./]*\z", "")


def extract_abn(participant: Column | str) -> Column:
    """Extract the business number from a participant id: `scheme:ABN[:suffix]` or a bare ABN."""
    return substring_index(substring_index(participant, ":", 2), ":", -1)
