"""Column expressions over raw JSON text, for values that must round-trip unchanged.

Spark's JSON parser reformats numbers and rejects strings longer than 20 million characters. These
functions only split and reassemble objects and arrays, so values of any size keep their raw text.
A missing value is SQL null, and a JSON null is the string 'null'. Except for `is_valid` and
`is_object`, the functions expect valid JSON.
"""

from __future__ import annotations

import secrets
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_join,
    btrim,
    call_function,
    coalesce,
    col,
    concat,
    concat_ws,
    create_map,
    expr,
    get,
    lit,
    map_concat,
    map_entries,
    map_filter,
    regexp_replace,
    to_json,
    transform,
    try_element_at,
    try_parse_json,
    try_variant_get,
    when,
)

from duebook.functions.binding import let

STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
VALID_STRING_PATTERN = r'"(?:[^"\\\x00-\x1F]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+"'
NUMBER_PATTERN = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][-+]?\d++)?"

# By default, `from_json` rejects strings longer than 20 million characters.
UNLIMITED_STRING_OPTIONS = f"map('maxStringLen', '{2**31 - 1}')"

# Random digits used as a sentinel in text, so that input cannot be crafted to collide with it.
NONCE = str(10**19 + secrets.randbelow(9 * 10**19))

# JSON path of the parsed value within the result of `parse_wrapped`.
ROOT_PATH = "$[0]"
_IS_COMPLETE_SQL = (
    f"enclosed -> try_variant_get(enclosed, '$[1]', 'string') = '{NONCE}'"
)

# Match a container nested up to three levels deep, and a fragment up to the next bracket or comma.
_SHALLOW_CONTAINER_PATTERN = reduce(
    lambda inner, _: rf'[\[{{](?:[^"\[\]{{}}]++|{STRING_PATTERN}|{inner})*+[\]}}]',
    range(3),
    "(?!)",
)
_FRAGMENT_PATTERN = (
    rf'(?:[^"\[\]{{}},]++|{STRING_PATTERN}|{_SHALLOW_CONTAINER_PATTERN})*+[\[\]{{}},]'
)
# Matches one object member in the common case: a key with no escapes and a shallow value.
_SIMPLE_MEMBER_PATTERN = rf'\G\s*+[{{,]\s*+"([^"\\]*+)"\s*+:\s*+({STRING_PATTERN}|[-+.\w]++|{_SHALLOW_CONTAINER_PATTERN})\s*+(\}}?)\s*+'

# Split a container into fragments, compute the nesting depth before each, and rejoin the nested
# ones. Valid JSON cannot contain the raw control characters used here, so they are safe delimiters.
_FRAGMENTS_SQL = rf"""
regexp_extract_all(regexp_extract(source, r'(?s)[\[{{](.*)[\]}}]', 1) || ',', r'{_FRAGMENT_PATTERN}', 0)
"""
_ITEMS_SQL = rf"""
array_remove(split(array_join(zip_with(
    {_FRAGMENTS_SQL},
    aggregate({_FRAGMENTS_SQL}, array(0), (depths, piece) -> depths || array(
        element_at(depths, -1) + decode(right(piece, 1), ',', 0, '[', 1, '{{', 1, -1)
    )),
    (piece, depth) -> if(depth = 0, '\u0001' || btrim(piece, ', \t\r\n'), piece)
), ''), '\u0001'), '')
"""

# Fast path for most objects: a single regex pass inserts a delimiter after each key and value. If
# that pass does not reach the closing brace, fall back to splitting the object like an array.
_MEMBERS_SQL = rf"""
source -> transform(
    array(regexp_replace(source, r'{_SIMPLE_MEMBER_PATTERN}', '$1\u0001$2\u0002$3')),
    marked -> if(
        endswith(marked, '\u0002}}'),
        str_to_map(left(marked, length(marked) - 2), '\u0002', '\u0001'),
        map_from_entries(transform({_ITEMS_SQL}, item -> struct(
            from_json(
                '[' || regexp_extract(item, r'{STRING_PATTERN}', 0) || ']', 'array<string>', {UNLIMITED_STRING_OPTIONS}
            )[0],
            regexp_replace(item, r'\A{STRING_PATTERN}\s*+:\s*+', '')
        )))
    )
)[0]
"""

_DECODE_STRINGS_SQL = (
    f"from_json('[' || %s || ']', 'array<string>', {UNLIMITED_STRING_OPTIONS})"
)
_AS_TEXT_SQL = rf"""
written -> CASE
    WHEN startswith(written, '"')
        THEN if(contains(written, '\\'), {_DECODE_STRINGS_SQL % "written"}[0], btrim(written, '"'))
    WHEN startswith(written, '{{') OR startswith(written, '[') THEN array_join(transform(
        regexp_extract_all(written, r'{STRING_PATTERN}|[^"\s]++', 0),
        token -> if(contains(token, '\\'), btrim(to_json({_DECODE_STRINGS_SQL % "token"}), '[]'), token)
    ), '')
    WHEN written != 'null' THEN written
END
"""


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def parse_wrapped(text: Column | str) -> Column:
    """Parse exactly one JSON value into a variant holding it at `ROOT_PATH`; null on failure.

    Spark's parser stops after the first value and ignores trailing content. To detect that, the
    text is wrapped in an array whose second element is a sentinel, which only parses in that
    position if there is no trailing content.
    """
    wrapped = try_parse_json(concat(lit("["), text, lit(f',"{NONCE}"]')))
    return get(call_function("filter", array(wrapped), expr(_IS_COMPLETE_SQL)), 0)


def parse_strict(text: Column | str) -> Column:
    """Parse exactly one JSON value into a variant; null if invalid or over the parser's limits."""
    return try_variant_get(parse_wrapped(text), ROOT_PATH, "variant")


def is_valid(text: Column | str) -> Column:
    """Return whether the text is exactly one JSON value.

    Text that the parser rejects is retried with its strings emptied and its numbers truncated.
    """
    simplified = regexp_replace(
        regexp_replace(text, VALID_STRING_PATTERN, '""'), r"(\d\d)\d++", "$1"
    )
    return coalesce(parse_wrapped(text), parse_wrapped(simplified)).isNotNull()


def is_object(text: Column | str) -> Column:
    """Return whether the text is exactly one JSON object."""
    return is_valid(text) & _to_column(text).rlike(r"\A\s*\{")


def is_string(value: Column) -> Column:
    """Return whether the value is a JSON string."""
    return value.startswith('"')


def array_elements(json_array: Column | str) -> Column:
    """Split a JSON array into the raw JSON text of each element."""
    return let(json_array, f"source -> {_ITEMS_SQL}")


def members(value: Column | str) -> Column:
    """Split a JSON object into a map of key to raw JSON text, preserving member order."""
    return let(value, _MEMBERS_SQL)


def get_member(value: Column, name: str) -> Column:
    """Return a member's raw JSON text; null if it is missing or the value is not an object."""
    return when(value.startswith("{"), try_element_at(members(value), lit(name)))


def unquote(json_string: Column) -> Column:
    """Decode a JSON string literal."""
    wrapped = concat(lit("["), json_string, lit("]"))
    decoded = call_function(
        "from_json", wrapped, lit("array<string>"), expr(UNLIMITED_STRING_OPTIONS)
    )[0]
    return when(json_string.contains("\\"), decoded).otherwise(
        btrim(json_string, lit('"'))
    )


def quote(text: Column | str) -> Column:
    """Encode text as a JSON string literal. SQL null becomes JSON null."""
    return btrim(to_json(array(text)), lit("[]"))


def text(value: Column) -> Column:
    """Return strings unquoted, null for null or missing values, and anything else as compact JSON.

    Compact JSON preserves number formatting and member order, and uses minimal escaping.
    """
    return let(value, _AS_TEXT_SQL)


def parse_integer(value: Column) -> Column:
    """Parse a JSON integer as a long. Strings, decimals and booleans return null."""
    return when(value.rlike(r"\A-?\d+\z"), value.try_cast("long"))


def to_json_array(values: Column) -> Column:
    """Build a JSON array from an array of raw JSON values."""
    return concat(lit("["), array_join(values, ",", "null"), lit("]"))


def format_member(quoted_name: Column, value: Column) -> Column:
    """Format an object member as `"name":value`. A missing value becomes JSON null."""
    return concat_ws(":", quoted_name, coalesce(value, lit("null")))


def format_members(fields: Column | str) -> Column:
    """Apply `format_member` to each entry in a map of raw JSON values."""
    entries = map_entries(fields)
    return transform(
        entries, lambda entry: format_member(quote(entry["key"]), entry["value"])
    )


def join_members(formatted_members: Column) -> Column:
    """Join an array of formatted members into a JSON object."""
    return concat(lit("{"), array_join(formatted_members, ","), lit("}"))


def to_json_object(fields: Column | str) -> Column:
    """Build a JSON object from a map of raw JSON values. Missing values become JSON null."""
    return join_members(format_members(fields))


def drop_members(fields: Column | str, names: Sequence[str]) -> Column:
    """Remove the given keys from a map of members."""
    return map_filter(fields, lambda name, _: ~name.isin(list(names)))


def with_members(fields: Column | str, updates: Mapping[str, Column]) -> Column:
    """Add or overwrite entries in a map of members with the given raw JSON values."""
    pairs = [part for name, value in updates.items() for part in (lit(name), value)]
    return map_concat(drop_members(fields, list(updates)), create_map(*pairs))
