"""Convert between XML and structs. A `_name` field is an attribute; `_VALUE` is element text."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    lit,
    ltrim,
    regexp_extract_all,
    regexp_replace,
    struct,
    to_xml,
    when,
)
from pyspark.sql.types import ArrayType, DataType, StructField, StructType

# Characters that are illegal in XML 1.0, even as character references.
_ILLEGAL_CHAR_PATTERN = r"[\x00-\x08\x0B\x0C\x0E-\x1F\ufffe\uffff]"

# Opaque sections, whose content is not parsed as markup.
COMMENT_PATTERN = r"<!--(?:[^-]++|-(?!-))*+-->"
CDATA_PATTERN = r"<!\[CDATA\[(?:[^\]]++|\](?!\]>))*+\]\]>"
INSTRUCTION_PATTERN = r"<\?[\w:.-]++(?:[^?]++|\?(?!>))*+\?>"
OPAQUE_SECTION_PATTERN = f"{COMMENT_PATTERN}|{CDATA_PATTERN}|{INSTRUCTION_PATTERN}"
_SECTION_DELIMITERS = (("<!--", "-->"), (r"<!\[CDATA\[", r"\]\]>"), (r"<\?", r"\?>"))

# A Unicode noncharacter, which is legal in XML and reserved for internal application use.
_TEXT_SENTINEL = "\ufdd0"


def _extract_element_texts(xml: Column | str, tag: str, opaque_pattern: str) -> Column:
    """Extract the raw XML of each `tag` element, up to and including its end tag.

    An unclosed element ends before the next `tag` element, or at the end of the input.
    """
    other_tag = rf"<(?![!?]|{tag}[\s/>]|/{tag}\s*>)"
    content = rf"[^<]*+(?:(?:{other_tag}|{opaque_pattern}|<[!?])[^<]*+)*+"
    element = rf"<{tag}(?=[\s/>])(?:[^<>]*/>|{content}(?:</{tag}\s*>)?)"
    return array_remove(
        regexp_extract_all(xml, lit(f"(?s)({element})|{opaque_pattern}"), 1), ""
    )


def _section_prefix_pattern(opener: str, closer: str, *parts: str) -> str:
    """Build a regex for the start of an opaque section that contains `parts` in order."""
    return opener + "".join(f"(?:(?!{part}|{closer}).)*+{part}" for part in parts)


def split_elements(xml: Column | str, tag: str) -> Column:
    """Return the raw XML of each `tag` element, well-formed or not.

    Tags inside opaque sections are ignored. A section is treated as truncated, and so not opaque,
    if it runs into another `tag` element and is only closed by the closing delimiter of a section
    that opens there.
    """
    tag_with_child = rf"<{tag}(?:\s[^<>]*+)?>\s*+<\w"
    truncated = "|".join(
        f"{_section_prefix_pattern(opener, closer, tag_with_child, opener, closer)}(?!{opener})"
        for opener, closer in _SECTION_DELIMITERS[1:]
    )
    return _extract_element_texts(
        xml, tag, f"(?=<[!?])(?!{truncated})(?:{OPAQUE_SECTION_PATTERN})"
    )


def split_malformed_element(element_text: Column | str, tag: str) -> Column:
    """Re-split an element that failed to parse, to recover any elements merged into it.

    Start tags are matched even inside opaque sections, except in comments around whole elements.
    """
    section_with_tag = "|".join(
        _section_prefix_pattern(*delimiters, rf"<{tag}[\s/>]")
        for delimiters in _SECTION_DELIMITERS
    )
    commented_out = _section_prefix_pattern(
        *_SECTION_DELIMITERS[0], rf"(?:</{tag}\s*+|/)>\s*+-->"
    )
    return _extract_element_texts(
        element_text,
        tag,
        f"(?:(?={commented_out})|(?!{section_with_tag}))(?:{OPAQUE_SECTION_PATTERN})",
    )


def prepare_for_parsing(xml: Column, valued_tags: Sequence[str]) -> Column:
    """Preprocess XML so that `from_xml` does not lose element text.

    `from_xml` drops text before a comment or processing instruction, so these are removed. It also
    drops a blank `_VALUE`, so in `valued_tags` potentially blank text is prefixed with a sentinel,
    which `get_element_text` strips.
    """
    uncommented = regexp_replace(
        xml, f"({CDATA_PATTERN})|{COMMENT_PATTERN}|{INSTRUCTION_PATTERN}", "$1"
    )
    blank_tag = rf"(?:{'|'.join(valued_tags)})(?:\s[^<>]*+)?(?<!/)>(?=\s|&#|<!)"
    up_to_blank_tag = rf"\G(?:[^<]++|{CDATA_PATTERN}|<(?!{blank_tag}))*+<{blank_tag}"
    with_sentinels = regexp_replace(uncommented, up_to_blank_tag, f"$0{_TEXT_SENTINEL}")
    return when(xml.rlike(rf"<(?:!--|\?|{blank_tag})"), with_sentinels).otherwise(xml)


def get_element_text(parsed: Column) -> Column:
    """Return the text of an element that `from_xml` parsed from `prepare_for_parsing` output."""
    return ltrim(parsed["_VALUE"], lit(_TEXT_SENTINEL))


def build_element(**fields: Column | str | int) -> Column:
    """Build a struct of columns and literals. Pass attributes first; nulls are not rendered."""
    return struct(*(lit(value).alias(name) for name, value in fields.items()))


def replace_illegal_chars(text: Column) -> Column:
    """Replace characters that are illegal in XML with the Unicode replacement character."""
    return regexp_replace(text, _ILLEGAL_CHAR_PATTERN, "\ufffd")


def add_namespace_prefix(data_type: DataType, prefix: str) -> DataType:
    """Return a type to cast to that adds a namespace prefix to all elements and attributes."""

    def qualify_name(name: str) -> str:
        if name == "_VALUE":
            return name
        return f"_{prefix}:{name[1:]}" if name.startswith("_") else f"{prefix}:{name}"

    if isinstance(data_type, ArrayType):
        return ArrayType(add_namespace_prefix(data_type.elementType, prefix))
    if isinstance(data_type, StructType):
        fields = [
            StructField(qualify_name(f.name), add_namespace_prefix(f.dataType, prefix))
            for f in data_type
        ]
        return StructType(fields)
    return data_type


def render(root_name: str, content: Column) -> Column:
    """Serialize a struct as compact XML. Name validation is off because it rejects prefixes."""
    return to_xml(content, {"rowTag": root_name, "validateName": "false", "indent": ""})
