"""Jobs that rewrite the old side of every database for the next version of the application."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if

from duebook.operators import upgrade
from duebook.operators.catalog import select_column_rows
from duebook.operators.records import (
    OLD,
    TABLE_KEY,
    find_malformed_rows,
    select_side_records,
)
from duebook.operators.upgrade import (
    TREE_TO_LIST,
    UPGRADE_CLEANUP,
    Cleanup,
    Replacement,
)
from duebook.operators.view_attrs import convert_view_attrs
from duebook.operators.views import VIEW_TABLE
from duebook.plans.lineage import materialize
from duebook.sources.outputs import Output, TableWriteSpec, Version


def rewrite_definitions(
    dumps: DataFrame, out: str, rules: Sequence[Replacement] = TREE_TO_LIST
) -> Version:
    """Publish the rewritten `records` of the tables named in `rules`, partitioned by table."""
    rewritten = upgrade.apply_replacement_rules(select_side_records(dumps, OLD), rules)
    write_spec = TableWriteSpec(rewritten, partition_by=["table_name"])
    return Output(dumps.sparkSession, out).publish(records=write_spec)


def clean_tables(
    dumps: DataFrame, out: str, cleanup: Cleanup = UPGRADE_CLEANUP
) -> Version:
    """Publish the cleaned `records` and the catalog of their `columns`."""
    columns = select_column_rows(dumps).filter(col("side") == OLD)
    return Output(dumps.sparkSession, out).publish(
        records=upgrade.clean_records(select_side_records(dumps, OLD), cleanup),
        columns=upgrade.clean_catalog(columns, cleanup),
    )


def _get_account_companies(accounts: DataFrame) -> DataFrame:
    company_id = col("bridge_company_id").alias("company_id")
    return accounts.select("db_id", "account_id", company_id).dropna()


def upgrade_accounts(dumps: DataFrame, out: str) -> Version:
    """Publish the multi-company `accounts` and the bridge table `account_companies`."""
    accounts = upgrade.rekey_json_by_company(
        select_side_records(dumps, OLD, [upgrade.ACCOUNT_TABLE])
    )
    with Output(dumps.sparkSession, out).new_version() as version:
        version.write("accounts", accounts)
        version.write(
            "account_companies", _get_account_companies(version.read("accounts"))
        )
    return version


def upgrade_databases(
    dumps: DataFrame,
    out: str,
    rules: Sequence[Replacement] = TREE_TO_LIST,
    cleanup: Cleanup = UPGRADE_CLEANUP,
) -> Version:
    """Run the full upgrade on every old database and publish the results in one atomic commit.

    Tables: `records` with their `action`, the keys of `deleted` records, `account_companies`, the
    catalog of `columns`, a `report` per database and table, and the excluded `malformed` rows.
    """
    old_dumps = dumps.filter(col("side") == OLD)
    upgraded = materialize(
        upgrade.upgrade_records(select_side_records(dumps, OLD), rules, cleanup)
    )
    action = col("action")
    counts = (
        count_if(action == name).alias(name)
        for name in ("changed", "deleted", "unchanged")
    )
    return Output(dumps.sparkSession, out).publish(
        records=upgraded.filter(action != "deleted"),
        deleted=upgraded.filter(action == "deleted"),
        account_companies=_get_account_companies(
            upgraded.withColumnRenamed("id", "account_id")
        ),
        columns=upgrade.upgrade_catalog(select_column_rows(old_dumps), cleanup),
        report=upgraded.groupBy(*TABLE_KEY).agg(*counts),
        malformed=find_malformed_rows(old_dumps),
    )


def convert_views(dumps: DataFrame, out: str) -> Version:
    """Publish the `views` with their `attrs` conditions converted."""
    views = convert_view_attrs(select_side_records(dumps, OLD, [VIEW_TABLE]))
    return Output(dumps.sparkSession, out).publish(views=views)
