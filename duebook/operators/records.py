"""Select, parse and deduplicate the records in database dumps.

Thousands of tables share one DataFrame, so each record's columns are encoded as a JSON object. It
is stored and shuffled as a string (`definition`) and processed as a map from column name to raw
JSON text (`fields`). Columns that no rule modifies therefore keep their exact text at any length.

A dump may contain duplicate records. Operators filter and project before calling
`deduplicate_records` to keep its shuffle small.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    lit,
    map_entries,
    sort_array,
    transform_values,
    try_element_at,
    when,
)

from duebook.functions import json_text as J
from duebook.plans.lineage import evaluate_once

# Values of a dump's `side` column: before and after the upgrade.
OLD = "old"
NEW = "new"

COMPANY_TABLE = "res_company"

TABLE_KEY = ("db_id", "table_name")
RECORD_KEY = (*TABLE_KEY, "id")


def _parse_record_id() -> Column:
    return when(col("name").rlike(r"\A-?\d+\z"), col("name").try_cast("long"))


def _has_object_definition() -> Column:
    return J.is_object("definition")


def select_all_records(
    dumps: DataFrame, tables: Sequence[str] | None = None
) -> DataFrame:
    """Select the `side`, key and `definition` of dump rows with a table name and an integer id."""
    table = col("table_name")
    record_id = _parse_record_id()
    return dumps.filter(
        (col("kind") == "row")
        & (table.isNotNull() if tables is None else table.isin(list(tables)))
        & record_id.isNotNull()
    ).select("side", *TABLE_KEY, record_id.alias("id"), "definition")


def select_side_records(
    dumps: DataFrame, side: str, tables: Sequence[str] | None = None
) -> DataFrame:
    """Select the key and `definition` of the records on the given side."""
    return select_all_records(dumps, tables).filter(col("side") == side).drop("side")


def with_fields(records: DataFrame) -> DataFrame:
    """Add `fields` and drop rows whose definition is not a JSON object."""
    parsed = evaluate_once(
        records, fields=when(_has_object_definition(), J.members("definition"))
    )
    return parsed.filter(col("fields").isNotNull())


def filter_well_formed(records: DataFrame) -> DataFrame:
    """Keep rows whose definition is a JSON object, for operators that do not need its fields."""
    return records.filter(_has_object_definition())


def find_malformed_rows(dumps: DataFrame) -> DataFrame:
    """Find dump rows that all operators skip for lacking a table name, valid id or JSON object."""
    is_valid = (
        col("table_name").isNotNull()
        & _parse_record_id().isNotNull()
        & _has_object_definition()
    )
    malformed = dumps.filter((col("kind") == "row") & ~is_valid)
    return malformed.select("side", *TABLE_KEY, "name", "definition")


def deduplicate_records(records: DataFrame) -> DataFrame:
    """Keep one row per record key. Expects records from a single side."""
    return records.dropDuplicates(list(RECORD_KEY))


def field(name: Column | str) -> Column:
    """Return the raw JSON text of a record's field, or null if the field is missing."""
    return try_element_at("fields", lit(name))


def text_field(name: Column | str) -> Column:
    """Return a record's field as text."""
    return J.text(field(name))


def integer_field(name: Column | str) -> Column:
    """Return a record's field as an integer, or null if it is not an integer."""
    return J.parse_integer(field(name))


def to_cell_array(fields: Column | str) -> Column:
    """Convert a map of raw JSON values to an array of (name, value) string structs."""
    text_values = transform_values(fields, lambda _, value: J.text(value))
    return map_entries(text_values).cast("array<struct<name: string, value: string>>")


def parse_cells(definition: Column | str) -> Column:
    """Parse a record's definition into the `to_cell_array` format, sorted by name."""
    return sort_array(to_cell_array(J.members(definition)))


def definition_to_cells(records: DataFrame) -> DataFrame:
    """Replace `definition` with its parsed `cells`."""
    return records.withColumn("cells", parse_cells("definition")).drop("definition")
