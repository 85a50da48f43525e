"""Look up full records in any dumped table by a column value, list of values or nested JSON key."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    exists,
    explode,
    lit,
    regexp_replace,
    when,
)

from duebook.functions import json_text as J
from duebook.functions.numbers import without_exponent
from duebook.operators.records import RECORD_KEY, field, with_fields


@dataclass(frozen=True)
class Lookup:
    """A query for records of `table` whose `column`, or the JSON member `key` in it, is in `values`.

    Matching is type-strict: strings match identical strings, numbers match numerically equal
    numbers, and booleans match the same boolean. Null and missing values never match. The column
    'id' refers to the record id.
    """

    name: str
    table: str
    column: str
    values: Sequence[str | bool | int | float | Decimal]
    key: str | None = None

    def __post_init__(self) -> None:
        if isinstance(self.values, str):
            raise TypeError(f"The values of {self.name} must be a list, not a text.")


def _canonicalize_number(number: Column) -> Column:
    """Normalize a numeric string so that equal numbers have the same representation."""
    trimmed = regexp_replace(number, r"\.0*\z|(\.\d*[1-9])0+\z", "$1")
    return regexp_replace(trimmed, r"\A-0\z", "0")


def _matches_lookup(lookup: Lookup) -> Column:
    value = col("id").cast("string") if lookup.column == "id" else field(lookup.column)
    if lookup.key is not None:
        value = J.get_member(value, lookup.key)
    string_values = [v for v in lookup.values if isinstance(v, str)]
    non_string_values = [
        str(v).lower() if isinstance(v, bool) else f"{Decimal(str(v)):f}"
        for v in lookup.values
        if not isinstance(v, str | None)
    ]

    def is_match(json_value: Column) -> Column:
        matches_non_string = _canonicalize_number(without_exponent(json_value)).isin(
            [_canonicalize_number(lit(x)) for x in non_string_values]
        )
        return when(
            J.is_string(json_value), J.unquote(json_value).isin(string_values)
        ).otherwise(matches_non_string)

    return (col("table_name") == lookup.table) & exists(array(value), is_match)


def lookup_records(records: DataFrame, lookups: Sequence[Lookup]) -> DataFrame:
    """Return one row per lookup and matching record, with `lookup_name` and the full record.

    All lookups share a single scan of their tables, and only matches are shuffled for deduplication.
    """
    candidates = records.filter(
        col("table_name").isin([lookup.table for lookup in lookups])
    )
    matched_names = array(
        *(when(_matches_lookup(lookup), lookup.name) for lookup in lookups)
    )
    lookup_name = explode(array_compact(matched_names.cast("array<string>"))).alias(
        "lookup_name"
    )
    return (
        with_fields(candidates)
        .select(lookup_name, *RECORD_KEY, "definition")
        .distinct()
    )
