"""Reports that migrate the records of every tenant database and validate the result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from duebook.jobs.migration import (
    extract_company,
    migrate_by_catalog,
    migrate_databases,
    migrate_in_waves,
    upsert_records,
)
from duebook.operators import migration
from duebook.operators.catalog import select_column_rows
from duebook.operators.records import (
    NEW,
    OLD,
    definition_to_cells,
    select_side_records,
    filter_well_formed,
)
from duebook.plans.keyed import union_all
from duebook.plans.lineage import materialize, new_work_folder_path
from duebook.sources.specs import read_stored_specs, get_tables_to_scan
from duebook.sources.tables import Tables

# The company to migrate from each old database, and the tables that hold its master data.
MIGRATED_COMPANY_ID = 6
MASTER_TABLES = ("res_company", "res_partner", "res_users", "account_account")

_DESTINATION_SCHEMA = (
    "db_id string, table_name string, id long, action string, definition string"
)


def _load_source_and_rules(tables: Tables) -> tuple[DataFrame, DataFrame]:
    specs = read_stored_specs(tables)
    return select_side_records(
        tables.dumps, OLD, get_tables_to_scan(specs)
    ), migration.parse_specs(specs)


def migrate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the company's old records with columns selected, renamed and filled per the specs."""
    source, rules = _load_source_and_rules(Tables(spark, data_dir))
    return migration.migrate_rows_as_cells(source, rules, MIGRATED_COMPANY_ID)


def fk_to_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bridge table rows that replace the many-to-one columns converted by the specs."""
    source, rules = _load_source_and_rules(Tables(spark, data_dir))
    return migration.build_bridge_rows(source, rules, MIGRATED_COMPANY_ID)


def database_migrate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate the company into every new database, and return the resulting destination records."""
    tables = Tables(spark, data_dir)
    output_dir = new_work_folder_path(spark, "migration")
    published = migrate_databases(
        tables.dumps, read_stored_specs(tables), output_dir, MIGRATED_COMPANY_ID
    )
    record_dfs = [version.read("records") for version in published.values()]
    return definition_to_cells(
        union_all(record_dfs or [spark.createDataFrame([], _DESTINATION_SCHEMA)])
    )


def company_waves_migrate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate the companies sequentially, and return action counts per wave and table."""
    tables = Tables(spark, data_dir)
    output_dir = new_work_folder_path(spark, "waves")
    return migrate_in_waves(
        tables.dumps, read_stored_specs(tables), output_dir
    ).read_appended("report")


def company_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the company's old records and all the records they depend on."""
    dumps = Tables(spark, data_dir).dumps
    output_dir = new_work_folder_path(spark, "extract")
    return extract_company(dumps, MIGRATED_COMPANY_ID, output_dir).read("records")


def replace_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the new records, upsert the old ones over them by id, and return the result."""
    dumps = Tables(spark, data_dir).dumps
    output_dir = new_work_folder_path(spark, "upsert")
    upsert_records(filter_well_formed(select_side_records(dumps, NEW)), output_dir)
    return upsert_records(
        filter_well_formed(select_side_records(dumps, OLD)), output_dir
    ).read("records")


def catalog_driven_migrate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate master data using specs generated from the catalogs, rejecting unsafe defaults."""
    dumps = Tables(spark, data_dir).dumps
    output_dir = new_work_folder_path(spark, "catalog-migration")
    return definition_to_cells(
        migrate_by_catalog(dumps, output_dir, MASTER_TABLES).read("records")
    )


def migration_orphan_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the many-to-one references left dangling when only one company is migrated."""
    tables = Tables(spark, data_dir)
    source, rules = _load_source_and_rules(tables)
    destination = select_side_records(tables.dumps, NEW)
    migrated = migration.migrate_into(destination, source, rules, MIGRATED_COMPANY_ID)
    all_source_records = select_side_records(tables.dumps, OLD)
    return migration.migration_orphan_check(
        materialize(migrated), all_source_records, rules
    )


def migration_constraint_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return migrated values that violate the new schema's columns, nullability or data types."""
    tables = Tables(spark, data_dir)
    migrated = migration.migrate_rows(
        *_load_source_and_rules(tables), MIGRATED_COMPANY_ID
    )
    destination_columns = select_column_rows(tables.dumps).filter(col("side") == NEW)
    return migration.migration_constraint_check(migrated, destination_columns)
