"""Bulk transformations that migrate existing records to the next version of the application."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    coalesce,
    col,
    create_map,
    explode,
    lit,
    map_entries,
    map_filter,
    map_keys,
    size,
    sort_array,
    to_json,
    transform_keys,
    transform_values,
    try_element_at,
    when,
)

from duebook.functions import json_text as J
from duebook.functions.text import or_default, replace_each
from duebook.operators.catalog import IGNORED_COLUMNS
from duebook.operators.records import (
    RECORD_KEY,
    TABLE_KEY,
    field,
    integer_field,
    text_field,
    with_fields,
    deduplicate_records,
)
from duebook.plans.keyed import get_latest_per_key
from duebook.plans.lineage import evaluate_once


class Replacement(NamedTuple):
    """Rule that replaces a substring in one column, or only an exact match if `whole` is set."""

    table: str
    column: str
    old: str
    new: str
    whole: bool = False


class Rename(NamedTuple):
    """Rule that renames one column of a table."""

    table: str
    old: str
    new: str


class Deletion(NamedTuple):
    """Rule that deletes the records of a table where `column` equals `value`."""

    table: str
    column: str
    value: str


@dataclass(frozen=True)
class Cleanup:
    """Columns to drop from every table, columns to rename, and records to delete."""

    dropped_columns: Sequence[str] = ()
    renames: Sequence[Rename] = ()
    deletions: Sequence[Deletion] = ()


# The next version renames tree views to list views. The rules are applied in order.
TREE_TO_LIST = (
    Replacement("ir_act_window_view", "view_mode", "tree", "list", whole=True),
    Replacement("ir_act_window", "view_mode", "tree", "list"),
    Replacement("ir_ui_view", "type", "tree", "list"),
    Replacement("ir_ui_view", "arch_db", "<tree", "<list"),
    Replacement("ir_ui_view", "arch_db", "tree>", "list>"),
    Replacement("ir_ui_view", "arch_db", "/tree", "/list"),
    Replacement("ir_ui_view", "arch_prev", "tree>", "list>"),
    Replacement("ir_ui_view", "arch_prev", "/tree", "/list"),
)

# Additional cleanup required for the next version to start.
UPGRADE_CLEANUP = Cleanup(
    dropped_columns=IGNORED_COLUMNS,
    renames=(Rename("employee_category_rel", "emp_id", "employee_id"),),
    deletions=(Deletion("res_lang", "name", "Serbian (Cyrillic) / српски"),),
)

ACCOUNT_TABLE = "account_account"

# Fallback `code_store` key for accounts without a company.
NULL_COMPANY_KEY = "old_code"

# The columns dropped from accounts, and the column that replaces them.
_SINGLE_COMPANY_COLUMNS = ("code", "company_id")
_CODE_STORE_COLUMN = "code_store"


def _apply_replacement(text: Column, rule: Replacement) -> Column:
    if rule.whole:
        return when(text == rule.old, rule.new).otherwise(text)
    return replace_each(text, [(rule.old, rule.new)])


def _get_target_columns(rules: Sequence[Replacement]) -> list[tuple[str, str]]:
    return list(dict.fromkeys((rule.table, rule.column) for rule in rules))


def _apply_replacements(
    records_df: DataFrame, rules: Sequence[Replacement]
) -> DataFrame:
    """Apply the rules to `fields` and add a `changed_columns` column."""

    def compute_update(name: Column, old_text: Column) -> Column:
        candidates = (
            when(
                (col("table_name") == table) & (name == column),
                reduce(
                    _apply_replacement,
                    (rule for rule in rules if rule[:2] == (table, column)),
                    old_text,
                ),
            )
            for table, column in _get_target_columns(rules)
        )
        new_text = coalesce(*candidates, old_text)
        return when(new_text != old_text, new_text)

    def apply_update(name: Column, old: Column) -> Column:
        new = try_element_at("updates", name)
        is_json = ~J.is_string(old) & J.is_valid(new)
        return when(new.isNull(), old).when(is_json, new).otherwise(J.quote(new))

    target_fields = map_filter(
        "fields", lambda name, _: name.isin([rule.column for rule in rules])
    )
    texts = transform_values(target_fields, lambda _, value: J.text(value))
    updates = map_filter(
        transform_values(texts, compute_update), lambda _, new: new.isNotNull()
    )
    return evaluate_once(records_df, updates=updates).withColumns(
        {
            "fields": transform_values("fields", apply_update),
            "changed_columns": map_keys("updates"),
        }
    )


def _serialize_definition(is_changed: Column) -> Column:
    """Serialize `fields` to JSON for changed records; otherwise keep `definition` verbatim."""
    return when(is_changed, J.to_json_object("fields")).otherwise(col("definition"))


def apply_replacement_rules(
    records_df: DataFrame, rules: Sequence[Replacement] = TREE_TO_LIST
) -> DataFrame:
    """Apply `rules` and return the records of the targeted tables with their `changed_columns`.

    Nested JSON values are rewritten as text and stored back as JSON. Unchanged records keep their
    definition verbatim.
    """
    target_df = records_df.filter(
        col("table_name").isin([rule.table for rule in rules])
    )
    definition = _serialize_definition(size("changed_columns") > 0).alias("definition")
    return _apply_replacements(
        with_fields(deduplicate_records(target_df)), rules
    ).select(*RECORD_KEY, definition, "changed_columns")


def build_replacement_log(
    rewritten_df: DataFrame, rules: Sequence[Replacement] = TREE_TO_LIST
) -> DataFrame:
    """Log the new value of each targeted column for each record from `apply_replacement_rules`."""
    target_columns = (
        when(col("table_name") == table, name)
        for table, name in _get_target_columns(rules)
    )
    column = col("column_name")
    return (
        with_fields(rewritten_df)
        .withColumn("column_name", explode(array_compact(array(*target_columns))))
        .select(
            *RECORD_KEY,
            column,
            text_field(column).alias("new_value"),
            array_contains("changed_columns", column).alias("changed"),
        )
    )


def _rename_column(name: Column, renames: Sequence[Rename]) -> Column:
    new_names = (
        when((col("table_name") == rename.table) & (name == rename.old), rename.new)
        for rename in renames
    )
    return coalesce(*new_names, name)


def _is_deleted(cleanup: Cleanup) -> Column:
    matches = (
        (col("table_name") == table) & text_field(column).eqNullSafe(value)
        for table, column, value in cleanup.deletions
    )
    return reduce(or_, matches, lit(False))


def _clean_fields(cleanup: Cleanup) -> Column:
    def should_keep(name: Column, _: Column) -> Column:
        should_drop = name.isin(list(cleanup.dropped_columns))
        for table, old, new in cleanup.renames:
            should_drop |= (
                (col("table_name") == table) & (name == new) & field(old).isNotNull()
            )
        return ~should_drop

    return transform_keys(
        map_filter("fields", should_keep),
        lambda name, _: _rename_column(name, cleanup.renames),
    )


def clean_records(
    records_df: DataFrame, cleanup: Cleanup = UPGRADE_CLEANUP
) -> DataFrame:
    """Apply a cleanup to records. A renamed column overwrites an existing one with its new name."""
    remaining_df = with_fields(deduplicate_records(records_df)).filter(
        ~_is_deleted(cleanup)
    )
    return remaining_df.select(
        *RECORD_KEY, J.to_json_object(_clean_fields(cleanup)).alias("definition")
    )


def clean_catalog(
    columns_df: DataFrame, cleanup: Cleanup = UPGRADE_CLEANUP
) -> DataFrame:
    """Apply column drops and renames to one side's `select_column_rows` output and deduplicate."""
    name = col("column_name")
    new_name = _rename_column(name, cleanup.renames)
    renamed_df = columns_df.filter(
        ~name.isin(list(cleanup.dropped_columns))
    ).withColumns({"column_name": new_name, "renamed": new_name != name})
    deduplicated_df = get_latest_per_key(
        renamed_df, [*TABLE_KEY, "column_name"], ["renamed"]
    )
    return deduplicated_df.select(*columns_df.columns)


def _build_code_store(company_id: Column) -> Column:
    key = or_default(company_id.cast("string"), NULL_COMPANY_KEY)
    return to_json(create_map(key, text_field("code")))


def _build_account_fields(code_store: Column) -> Column:
    retained_fields = J.drop_members("fields", _SINGLE_COMPANY_COLUMNS)
    return J.with_members(retained_fields, {_CODE_STORE_COLUMN: code_store})


def rekey_json_by_company(
    accounts_df: DataFrame, bridge_df: DataFrame | None = None
) -> DataFrame:
    """Convert accounts to the multi-company schema.

    The company id moves out of the record into `bridge_company_id`, and the code moves into
    `code_store`, a JSON object keyed by that id. `definition` is the updated record. An account
    without a company falls back to its lowest company id in `bridge_df` (`db_id`, `account_id`,
    `company_id`).
    """
    df = deduplicate_records(accounts_df)
    company_id = integer_field("company_id")
    if bridge_df is not None:
        by_account = bridge_df.groupBy("db_id", col("account_id").alias("id"))
        df = df.join(
            by_account.agg(F.min("company_id").alias("owner")), ["db_id", "id"], "left"
        )
        company_id = coalesce(company_id, "owner")
    code_store = _build_code_store(company_id)
    return with_fields(df).select(
        "db_id",
        col("id").alias("account_id"),
        company_id.alias("bridge_company_id"),
        code_store.alias("code_store"),
        J.to_json_object(_build_account_fields(code_store)).alias("definition"),
    )


def upgrade_records(
    records_df: DataFrame,
    rules: Sequence[Replacement] = TREE_TO_LIST,
    cleanup: Cleanup = UPGRADE_CLEANUP,
) -> DataFrame:
    """Apply the cleanup, replacement rules and account rekeying to all records in a single pass.

    `action` is 'deleted', 'changed' or 'unchanged'. Deleted records have a null `definition`.
    `bridge_company_id` is populated only for accounts.
    """
    is_account = col("table_name") == ACCOUNT_TABLE
    company_id = col("bridge_company_id")
    cleaned_df = evaluate_once(
        with_fields(deduplicate_records(records_df)),
        deleted=_is_deleted(cleanup),
        before=sort_array(map_entries("fields")),
        bridge_company_id=when(is_account, integer_field("company_id")),
        fields=_clean_fields(cleanup),
    )
    old_store = field(_CODE_STORE_COLUMN)
    new_store = _build_code_store(company_id)
    is_same_store = ~J.is_string(old_store) & (J.text(old_store) == new_store)
    account_fields = _build_account_fields(
        when(is_same_store, old_store).otherwise(new_store)
    )
    upgraded_df = evaluate_once(
        _apply_replacements(cleaned_df, rules),
        fields=when(is_account, account_fields).otherwise(col("fields")),
    )
    is_deleted = col("deleted")
    is_changed = sort_array(map_entries("fields")) != col("before")
    return upgraded_df.select(
        *RECORD_KEY,
        when(is_deleted, "deleted")
        .when(is_changed, "changed")
        .otherwise("unchanged")
        .alias("action"),
        when(~is_deleted, _serialize_definition(is_changed)).alias("definition"),
        company_id,
    )


def upgrade_catalog(
    columns_df: DataFrame, cleanup: Cleanup = UPGRADE_CLEANUP
) -> DataFrame:
    """Apply the schema changes of `upgrade_records` to one side's `select_column_rows` output."""
    is_account = col("table_name") == ACCOUNT_TABLE
    name = col("column_name")
    code_store_metadata = {
        "column_name": _CODE_STORE_COLUMN,
        "data_type": "jsonb",
        "not_null": False,
    }
    code_store_df = (
        columns_df.filter(is_account & (name != _CODE_STORE_COLUMN))
        .groupBy("side", *TABLE_KEY)
        .agg((F.max("ordinal_position") + 1).alias("ordinal_position"))
        .withColumns(
            {column: lit(value) for column, value in code_store_metadata.items()}
        )
    )
    is_replaced = is_account & name.isin(*_SINGLE_COMPANY_COLUMNS, _CODE_STORE_COLUMN)
    retained_df = clean_catalog(columns_df, cleanup).filter(~is_replaced)
    return retained_df.unionByName(code_store_df, allowMissingColumns=True)
