"""Column expressions over semi-structured JSON stored as variants.

Unlike `from_json`, variants distinguish a missing member (SQL null) from a JSON null (a value).
They also keep decimals exact and preserve members that are not declared in a schema.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    call_function,
    coalesce,
    col,
    expr,
    inline,
    isnull,
    lit,
    regexp_extract_all,
    schema_of_variant,
    struct,
    try_variant_get,
    when,
)
from pyspark.sql.types import StructField, StructType

from duebook.functions import json_text as J

# When placeholders are needed, all strings over this size are replaced so the rest fits a variant.
_MAX_INLINE_TOKEN_BYTES = 200
_TOKEN_INDEX_DIGITS = 10

# A variant stores a number with an exponent or more than 38 digits as a double.
_INEXACT_NUMBER_PATTERN = r"-?\d(?:[\d.]{38}|[\d.]*+[eE])"
_OVERSIZED_NUMBER_PATTERN = r"(?:\D*+\d){1001}"

# A key within the parser's length limit is tokenized with its colon, so it is never replaced.
_MEMBER_NAME_PATTERN = r'"(?:[^"\\]|\\.){0,25000}+"\s*+:'
_TOKEN_PATTERN = (
    rf'(?s){_MEMBER_NAME_PATTERN}|{J.STRING_PATTERN}|[-+.\w]++|[^-+.\w"]++|".*+'
)

# A placeholder has the same JSON type as its token, so substitution does not affect validity.
_PLACEHOLDER_SQL = (
    f"'{J.NONCE}' || lpad(string(place), {_TOKEN_INDEX_DIGITS}, '0') || '1'"
)
_INSERT_PLACEHOLDER_SQL = rf"""
(token, place) -> CASE
    WHEN octet_length(token) > {_MAX_INLINE_TOKEN_BYTES} AND token RLIKE r'\A{J.VALID_STRING_PATTERN}\z'
        THEN '"' || {_PLACEHOLDER_SQL} || '"'
    WHEN token RLIKE r'\A(?=%s){J.NUMBER_PATTERN}\z' THEN {_PLACEHOLDER_SQL}
    ELSE token
END
"""
_NULL_DOCUMENT_SQL = "cast(NULL AS struct<document: variant, lifted: array<string>>)"

# Restores the original tokens in JSON text split at each placeholder. A placeholder followed by an
# escaped quote is inside a JSON-encoded string, so its token needs another level of escaping.
_LIFTED = f"lifted[int(left(part, {_TOKEN_INDEX_DIGITS}))]"
_REST = f"substr(part, {_TOKEN_INDEX_DIGITS + 2})"
_RESTORE_TOKEN_SQL = rf"""
(part, number) -> CASE
    WHEN number = 0 THEN part
    WHEN startswith({_REST}, '\\') THEN regexp_replace(
        to_json(array(to_json(
            from_json('[' || {_LIFTED} || ']', 'array<string>', {J.UNLIMITED_STRING_OPTIONS})
        ))),
        r'\A\["\[\\"|\\"\]"\]\z', ''
    ) || {_REST}
    ELSE regexp_replace({_LIFTED}, r'\A"|"\z', '') || {_REST}
END
"""


def parse_documents(
    df: DataFrame, json_col: str, exact_numbers: bool = True
) -> DataFrame:
    """Parse JSON of any size into a `document` column; null unless it is exactly one JSON value.

    Build paths into the document with `path`, and extract strings through `with_values`. Each text
    is parsed once, unmodified, unless the parser rejects it. It is then retried with long tokens
    replaced by placeholders, and the originals are stored in the `lifted` column. `exact_numbers`
    does the same for numbers that a variant would store as a double, at the cost of an extra scan
    of each text. The substitution is not visible in extracted values.
    """
    tokens = regexp_extract_all(json_col, lit(_TOKEN_PATTERN), 0)
    insert_placeholder = expr(
        _INSERT_PLACEHOLDER_SQL
        % (_INEXACT_NUMBER_PATTERN if exact_numbers else _OVERSIZED_NUMBER_PATTERN)
    )
    with_placeholders = array_join(
        call_function("transform", tokens, insert_placeholder), ""
    )

    def try_parse(acc: Column, use_placeholders: Column) -> Column:
        document = J.parse_wrapped(
            when(use_placeholders, with_placeholders).otherwise(col(json_col))
        )
        result = struct(
            document.alias("document"), when(use_placeholders, tokens).alias("lifted")
        )
        return when(acc["document"].isNull(), result).otherwise(acc)

    attempts_sql = "array(false, true)"
    if exact_numbers:
        attempts_sql = rf"if(`{json_col}` RLIKE r'[:,\[]\s*+{_INEXACT_NUMBER_PATTERN}', array(true), {attempts_sql})"
    parsed = aggregate(expr(attempts_sql), expr(_NULL_DOCUMENT_SQL), try_parse)
    return df.select("*", inline(array(parsed)))


def path(*segments: str) -> str:
    """Build the JSON path to a member of the parsed `document`, or to its root by default."""
    return ".".join((J.ROOT_PATH, *segments))


def _restore_tokens(field: StructField) -> Column:
    """Serialize a column to JSON, replace placeholders with their tokens, and parse it back."""
    schema = StructType([StructField("value", field.dataType)]).json()
    parts_sql = f"split(to_json(named_struct('value', `{field.name}`)), '{J.NONCE}')"
    restored_json = expr(
        f"array_join(transform({parts_sql}, {_RESTORE_TOKEN_SQL}), '')"
    )
    parsed = call_function(
        "from_json", restored_json, lit(schema), expr(J.UNLIMITED_STRING_OPTIONS)
    )
    return when(isnull("lifted"), col(field.name)).otherwise(parsed["value"])


def with_values(parsed_df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns of strings extracted from `document`, optionally nested in arrays and structs.

    Placeholders are replaced with their original tokens, including inside JSON-encoded strings.
    """
    extracted_df = parsed_df.withColumns(columns)
    return extracted_df.withColumns(
        {name: _restore_tokens(extracted_df.schema[name]) for name in columns}
    )


def get_member(value: Column | str, path: str) -> Column:
    """Return the variant at a JSON path; null only if it is missing. This copies the subtree."""
    return try_variant_get(value, path, "variant")


def text(value: Column | str, path: str = "$") -> Column:
    """Return strings unquoted, null for null or missing values, and the rest as compact JSON."""
    return try_variant_get(value, path, "string")


def get_boolean(value: Column) -> Column:
    """Extract a JSON boolean. Strings and numbers return null."""
    return when(
        schema_of_variant(value) == "BOOLEAN", try_variant_get(value, "$", "boolean")
    )


def _struct_ddl(names: Sequence[str], member_type: str) -> str:
    fields = (f"`{name.replace('`', '``')}`: {member_type}" for name in names)
    return f"struct<{', '.join(fields)}>"


def get_fields(
    value: Column | str, path: str, names: Sequence[str], member_type: str = "string"
) -> Column:
    """Extract the named members of a JSON object as a struct, by default as strings (see `text`)."""
    return try_variant_get(value, path, _struct_ddl(names, member_type))


def get_object_array(value: Column | str, path: str, names: Sequence[str]) -> Column:
    """Extract a JSON array as structs holding the named members as strings (see `text`).

    Returns null if the value is not an array. Elements that are not objects become null.
    """
    return try_variant_get(value, path, f"array<{_struct_ddl(names, 'string')}>")


def get_members(value: Column | str, path: str = "$") -> Column:
    """Extract the members of a JSON object as a map; null if the value is not an object."""
    return try_variant_get(value, path, "map<string,variant>")


def is_object(value: Column | str, path: str = "$") -> Column:
    """Return whether the path holds a JSON object. Only objects can be cast to a struct."""
    return try_variant_get(value, path, "struct<>").isNotNull()


def has_non_object(document_col: str, *paths: str) -> Column:
    """Return whether any of the paths holds a non-object value, including JSON null."""
    conditions = (
        f"try_variant_get(`{document_col}`, '{path}', 'struct<>') IS NULL"
        f" AND try_variant_get(`{document_col}`, '{path}') IS NOT NULL"
        for path in paths
    )
    return expr(" OR ".join(conditions))


def get_localized_text(translations: Column | str, locales: Sequence[str]) -> Column:
    """Return the first available translation for `locales` from a JSON object keyed by locale."""
    parsed = J.parse_strict(translations)
    return coalesce(*(text(parsed, f"$.{locale}") for locale in locales))
