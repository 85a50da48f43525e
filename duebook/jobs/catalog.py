"""Jobs that publish catalog snapshots and schema diffs for a fleet of databases."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from duebook.functions.text import or_unknown
from duebook.operators import catalog, relationships
from duebook.operators.catalog import IGNORED_COLUMNS
from duebook.operators.mapping import generate_specs
from duebook.operators.records import NEW, OLD, TABLE_KEY
from duebook.plans.lineage import materialize
from duebook.sources.outputs import Output, TableWriteSpec, Version
from duebook.sources.specs import as_json_lines


def snapshot_catalogs(dumps: DataFrame, out: str) -> Version:
    """Publish typed, deduplicated `columns` and `objects`, and `tables` with owning modules."""
    return Output(dumps.sparkSession, out).publish(
        columns=catalog.select_column_rows(dumps).distinct(),
        objects=catalog.select_object_rows(dumps).distinct(),
        tables=catalog.catalog_snapshot(dumps),
    )


def _get_changed_tables(dumps: DataFrame, table_diffs: DataFrame) -> DataFrame:
    side = when(col("status") == "Removed", OLD).otherwise(NEW)
    return (
        table_diffs.filter(col("status") != "Unchanged")
        .withColumn("side", side)
        .join(catalog.get_table_modules(dumps), ["side", *TABLE_KEY], "left")
        .select(*TABLE_KEY, or_unknown("module").alias("module"), "status")
    )


def compare_schemas(
    dumps: DataFrame, out: str, ignored_columns: Sequence[str] = IGNORED_COLUMNS
) -> Version:
    """Publish the full schema diff and the migration specs for every database.

    Tables: `summary`, `tables` (partitioned by status: added, removed or modified),
    `field_changes` (columns and foreign keys), `object_changes`, `relationships` and `specs`.
    """
    schemas = materialize(catalog.select_catalog_rows(dumps))
    table_diffs = catalog.table_diff(schemas, ignored_columns)
    return Output(dumps.sparkSession, out).publish(
        summary=catalog.table_summary(dumps, table_diffs),
        tables=TableWriteSpec(
            _get_changed_tables(schemas, table_diffs), partition_by=["status"]
        ),
        field_changes=relationships.fk_change_report(schemas, ignored_columns),
        object_changes=catalog.object_diff(
            schemas.filter(col("kind") != "foreign_key")
        ),
        relationships=relationships.build_relationship_graph(schemas),
        specs=as_json_lines(generate_specs(schemas, ignored_columns)),
    )


def publish_specs(
    dumps: DataFrame, out: str, ignored_columns: Sequence[str] = IGNORED_COLUMNS
) -> Version:
    """Publish only the generated migration `specs`."""
    specs = as_json_lines(generate_specs(dumps, ignored_columns))
    return Output(dumps.sparkSession, out).publish(specs=specs)
