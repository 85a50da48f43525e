"""Read and write migration specs. A spec table has `table_name` and a JSON string column, `spec`.

If the table has a `db_id` column, each spec applies to one database. Otherwise it applies to all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, json_tuple

from duebook.functions.text import path_segment, strip_extension
from duebook.sources import hadoop
from duebook.sources.folders import read_folder
from duebook.sources.formats import TEXT
from duebook.sources.outputs import TableWriteSpec
from duebook.sources.tables import Tables

_MAX_PUSHDOWN_TABLES = 1_000


def get_tables_to_scan(specs_df: DataFrame) -> list[str] | None:
    """Return the specs' table names for predicate pushdown, or None if there are too many."""
    rows = specs_df.select("table_name").take(_MAX_PUSHDOWN_TABLES + 1)
    return [name for (name,) in rows] if len(rows) <= _MAX_PUSHDOWN_TABLES else None


def read_stored_specs(tables: Tables) -> DataFrame:
    """Read hand-written specs from the `lookups` table."""
    return tables.lookup("mapping").select(col("code").alias("table_name"), "spec")


def read_spec_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read hand-written specs from a folder of `<table>.json` files."""
    files_df = read_folder(spark, folder).filter(col("path").endswith(".json"))
    table_name = strip_extension(path_segment("path", -1))
    return files_df.select(table_name.alias("table_name"), col("body").alias("spec"))


def as_json_lines(specs_df: DataFrame) -> TableWriteSpec:
    """Prepare generated specs for writing as JSON Lines. Each includes its database and table."""
    return TableWriteSpec(specs_df.select("spec"), TEXT)


def read_spec_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read generated specs in the `as_json_lines` format, including any later edits."""
    key_cols = json_tuple("value", "db_id", "table").alias("db_id", "table_name")
    return spark.read.text(hadoop.escape_glob(path)).select(
        key_cols, col("value").alias("spec")
    )
