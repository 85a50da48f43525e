"""Queries that migrate the old databases to the next version and find the views that will break."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc

from duebook.jobs.upgrade import (
    clean_tables,
    convert_views,
    rewrite_definitions,
    upgrade_accounts,
    upgrade_databases,
)
from duebook.operators import lookups, upgrade, views
from duebook.operators.lookups import Lookup
from duebook.operators.records import (
    OLD,
    RECORD_KEY,
    definition_to_cells,
    select_side_records,
    text_field,
    with_fields,
)
from duebook.operators.view_attrs import convert_attrs
from duebook.plans.lineage import new_work_folder_path
from duebook.sources.tables import Tables

# Fields removed in the next version: from all models, and from partners only.
REMOVED_FIELDS = ("detailed_type", "ubl_cii_format")
REMOVED_PARTNER_FIELD = "team_id"

MAX_SEARCH_RESULTS = 100

# Lookups for the records to review before an upgrade.
UPGRADE_LOOKUPS = (
    Lookup("action_model", "ir_act_window", "res_model", ["stock.item"]),
    Lookup("action_id", "ir_act_window", "id", [2]),
    Lookup("action_views", "ir_act_window_view", "act_window_id", [2]),
    Lookup("module_data", "ir_model_data", "module", ["audit_trail", "web_extra"]),
    Lookup(
        "view_file",
        "ir_ui_view",
        "arch_fs",
        ["ba_suite/views/main.xml", "zor_suite/views/main.xml"],
    ),
    Lookup(
        "account_label",
        "account_account",
        "name",
        ["Freight", "Café Services", ""],
        "en_US",
    ),
)


def _load_old_records(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return select_side_records(Tables(spark, data_dir).dumps, OLD, [table])


def guarded_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite views and actions from tree to list, and return each targeted column's final value."""
    result = rewrite_definitions(
        Tables(spark, data_dir).dumps, new_work_folder_path(spark, "rewrite")
    )
    return upgrade.build_replacement_log(result.read("records"))


def table_cleanup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop, rename or delete data the next version rejects, and return the remaining records."""
    result = clean_tables(
        Tables(spark, data_dir).dumps, new_work_folder_path(spark, "cleanup")
    )
    return definition_to_cells(result.read("records"))


def rekey_json_by_company(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full record of each ledger account, with its code keyed by company."""
    accounts_df = upgrade.rekey_json_by_company(
        _load_old_records(spark, data_dir, upgrade.ACCOUNT_TABLE)
    )
    return definition_to_cells(accounts_df.select("db_id", "account_id", "definition"))


def account_company_upgrade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate ledger accounts to the multi-company schema, and return their company and code."""
    result = upgrade_accounts(
        Tables(spark, data_dir).dumps, new_work_folder_path(spark, "accounts")
    )
    return result.read("accounts").drop("definition")


def view_attrs_convert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the `attrs` conditions in all views, and return each view's resulting markup."""
    result = convert_views(
        Tables(spark, data_dir).dumps, new_work_folder_path(spark, "views")
    )
    return with_fields(result.read("views")).select(
        "db_id",
        col("id").alias("view_id"),
        text_field("name").alias("view_name"),
        text_field("arch_db").alias("arch_db"),
        "converted",
        "failed",
    )


def addon_view_attrs_convert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the `attrs` conditions in each add-on view, and count the failed conversions."""
    return convert_attrs(Tables(spark, data_dir).read("addon_views"))


def database_upgrade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full upgrade on every old database, and return the outcome for each record."""
    result = upgrade_databases(
        Tables(spark, data_dir).dumps, new_work_folder_path(spark, "upgrade")
    )
    outcomes_df = definition_to_cells(
        result.read("records").union(result.read("deleted"))
    )
    return outcomes_df.select(*RECORD_KEY, "action", "cells", "bridge_company_id")


def record_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full records that match the pre-upgrade lookups in every old database."""
    return lookups.lookup_records(
        select_side_records(Tables(spark, data_dir).dumps, OLD), UPGRADE_LOOKUPS
    )


def record_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each database's newest partner views that reference the removed partner field."""
    predicate = (text_field("model") == "res.partner") & views.contains_term(
        REMOVED_PARTNER_FIELD
    )
    matches_df = views.record_search(
        _load_old_records(spark, data_dir, views.VIEW_TABLE),
        predicate,
        MAX_SEARCH_RESULTS,
    )
    return matches_df.select(
        "db_id",
        col("id").alias("view_id"),
        text_field("name").alias("view_name"),
        *(text_field(name).alias(name) for name in views.MARKUP_COLUMNS),
    ).orderBy("db_id", desc("view_id"))


def dependents_by_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the views that reference a removed field, plus their children and grandchildren."""
    return views.find_dependents_by_depth(
        _load_old_records(spark, data_dir, views.VIEW_TABLE), REMOVED_FIELDS
    )


def view_dependents_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every view broken by a removed field, following inheritance transitively."""
    return views.find_transitive_dependents(
        _load_old_records(spark, data_dir, views.VIEW_TABLE), REMOVED_FIELDS
    )
