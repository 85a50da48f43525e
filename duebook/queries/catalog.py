"""Reports on the old and new schema of every tenant database."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from duebook.jobs.catalog import compare_schemas, publish_specs, snapshot_catalogs
from duebook.operators import catalog, relationships
from duebook.operators.mapping import summarize_specs
from duebook.plans.lineage import new_work_folder_path
from duebook.sources.specs import read_spec_lines
from duebook.sources.tables import Tables


def schema_compare_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the full schema diff and the migration specs, and return the summary."""
    output_dir = new_work_folder_path(spark, "schema-report")
    return compare_schemas(Tables(spark, data_dir).dumps, output_dir).read("summary")


def catalog_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the catalogs as typed tables, and return each table with its module and counts."""
    output_dir = new_work_folder_path(spark, "catalogs")
    return snapshot_catalogs(Tables(spark, data_dir).dumps, output_dir).read("tables")


def table_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each table as added, removed, modified or unchanged."""
    return catalog.table_diff(Tables(spark, data_dir).dumps)


def column_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return added columns, removed columns and type changes for tables in both versions."""
    return catalog.column_diff(Tables(spark, data_dir).dumps)


def object_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the changed indexes, foreign keys, views, sequences and triggers."""
    return catalog.object_diff(Tables(spark, data_dir).dumps)


def fk_change_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return column and foreign key changes together, with each key's cardinality and target."""
    return relationships.fk_change_report(Tables(spark, data_dir).dumps)


def relationship_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the many-to-one, one-to-many and many-to-many edges between the new tables."""
    return relationships.build_relationship_graph(Tables(spark, data_dir).dumps)


def migration_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each table's migration spec, and return the names listed in each section."""
    published = publish_specs(
        Tables(spark, data_dir).dumps, new_work_folder_path(spark, "specs")
    )
    return summarize_specs(read_spec_lines(spark, published.path("specs")))


def migration_load_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each database's tables into load waves, with parent tables before their children."""
    return relationships.migration_load_order(Tables(spark, data_dir).dumps)


def missing_modules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the modules used by each old database that are missing from the new one."""
    return catalog.missing_modules(Tables(spark, data_dir).dumps).orderBy(
        "db_id", "module"
    )


def id_high_water(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each table's maximum id and the value at which its sequence must restart."""
    return catalog.id_high_water_marks(Tables(spark, data_dir).dumps)
