"""Extract catalog metadata from database dumps and diff the old and new schemas.

Every key includes `db_id`, so a single job can compare many databases.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    concat,
    count,
    count_if,
    lit,
    struct,
    when,
)

from duebook.functions.text import or_default, or_unknown, replace_each
from duebook.operators.records import (
    NEW,
    OLD,
    TABLE_KEY,
    select_all_records,
    integer_field,
    text_field,
    filter_well_formed,
    with_fields,
)
from duebook.plans.joins import join_aggregated

# Bookkeeping columns from earlier migrations, excluded from all comparisons.
IGNORED_COLUMNS = ("old_erp_id",)

# Application metadata tables listing models, their declaring modules, and all modules.
MODEL_TABLE = "ir_model"
MODEL_DATA_TABLE = "ir_model_data"
MODULE_TABLE = "ir_module_module"

OBJECT_KINDS = ("index", "foreign_key", "view", "sequence", "trigger")
TABLE_STATUSES = ("Added", "Removed", "Modified", "Unchanged")
MODULE_STATES_IN_USE = ("installed", "to install", "to upgrade")

_SIDE_TABLE_KEY = ["db_id", "side", "table_name"]


def select_catalog_rows(dumps: DataFrame) -> DataFrame:
    """Return the schema metadata rows, which are a small fraction of the dumps."""
    return dumps.filter(
        (col("kind") != "row") | col("table_name").isin(MODEL_TABLE, MODEL_DATA_TABLE)
    )


def select_column_rows(dumps: DataFrame) -> DataFrame:
    """Return column definitions, including duplicates.

    A table exists on a side if it has at least one column there.
    """
    return dumps.filter(
        (col("kind") == "column") & col("table_name").isNotNull()
    ).select(
        *_SIDE_TABLE_KEY,
        col("name").alias("column_name"),
        col("definition").alias("data_type"),
        col("is_nullable").eqNullSafe("NO").alias("not_null"),
        "column_default",
        "ordinal_position",
    )


def select_object_rows(dumps: DataFrame) -> DataFrame:
    """Return indexes, foreign keys, views, sequences and triggers, including duplicates."""
    objects = dumps.filter(col("kind").isin(*OBJECT_KINDS))
    return objects.select("db_id", "side", "kind", "table_name", "name", "definition")


def get_table_modules(dumps: DataFrame) -> DataFrame:
    """Return the `module` that declares each table's model, or the first by name if several do."""
    models = with_fields(select_all_records(dumps, [MODEL_TABLE])).select(
        "db_id",
        "side",
        "id",
        replace_each(text_field("model"), [(".", "_")]).alias("table_name"),
    )
    declarations = (
        with_fields(select_all_records(dumps, [MODEL_DATA_TABLE]))
        .filter(text_field("model") == "ir.model")
        .groupBy("db_id", "side", integer_field("res_id").alias("id"))
        .agg(F.min(text_field("module")).alias("module"))
    )
    return (
        join_aggregated(models, declarations, ["db_id", "side", "id"])
        .dropna()
        .groupBy(*_SIDE_TABLE_KEY)
        .agg(F.min("module").alias("module"))
    )


def catalog_snapshot(dumps: DataFrame) -> DataFrame:
    """Return each table's module and its column, index, foreign key and trigger counts."""
    kinds = ("column", "index", "foreign_key", "trigger")
    count_columns = [f"{kind}_count" for kind in kinds]
    return (
        dumps.filter(col("kind").isin(*kinds) & col("table_name").isNotNull())
        .select(*_SIDE_TABLE_KEY, "kind", "name")
        .distinct()
        .groupBy(*_SIDE_TABLE_KEY)
        .agg(
            *(
                count_if(col("kind") == kind).alias(name)
                for kind, name in zip(kinds, count_columns)
            )
        )
        .filter(col("column_count") > 0)
        .join(get_table_modules(dumps), _SIDE_TABLE_KEY, "left")
        .select(*_SIDE_TABLE_KEY, or_unknown("module").alias("module"), *count_columns)
    )


def pair_old_and_new(
    df: DataFrame, keys: Sequence[str], value_columns: Sequence[str]
) -> DataFrame:
    """Return one row per key with `old` and `new` structs, null where that side lacks the key.

    A single aggregation deduplicates both sides and acts as a null-safe full outer join.
    """
    side = col("side")
    side_structs = (
        F.max(when(side == name, struct(*value_columns))).alias(name)
        for name in (OLD, NEW)
    )
    return df.filter(side.isin(OLD, NEW)).groupBy(*keys).agg(*side_structs)


def pair_columns(dumps: DataFrame) -> DataFrame:
    """Return each column with its `old` and `new` data type and nullability."""
    return pair_old_and_new(
        select_column_rows(dumps),
        [*TABLE_KEY, "column_name"],
        ["data_type", "not_null"],
    )


def _classify_change(is_changed: Column, label: str) -> Column:
    """Classify a `pair_old_and_new` row as 'Added', 'Removed', `label`, or null if unchanged."""
    added_or_removed = when(col(OLD).isNull(), "Added").when(
        col(NEW).isNull(), "Removed"
    )
    return added_or_removed.when(is_changed, label)


def _classify_column_change(ignored_columns: Sequence[str]) -> Column:
    type_changed = ~col("old.data_type").eqNullSafe(col("new.data_type"))
    return when(
        ~col("column_name").isin(list(ignored_columns)),
        _classify_change(type_changed, "Changed"),
    )


def table_diff(
    dumps: DataFrame, ignored_columns: Sequence[str] = IGNORED_COLUMNS
) -> DataFrame:
    """Return each table's diff status. Only column name or type changes count as 'Modified'."""
    status = (
        when(count(OLD) == 0, "Added")
        .when(count(NEW) == 0, "Removed")
        .when(count(_classify_column_change(ignored_columns)) > 0, "Modified")
        .otherwise("Unchanged")
    )
    return pair_columns(dumps).groupBy(*TABLE_KEY).agg(status.alias("status"))


def table_summary(dumps: DataFrame, table_statuses: DataFrame) -> DataFrame:
    """Count `table_diff` results by status, returning four rows per database in the dumps."""
    counts = (
        dumps.select("db_id")
        .distinct()
        .unionByName(table_statuses, allowMissingColumns=True)
        .groupBy("db_id")
        .agg(
            *(count_if(col("status") == s).alias(f"Tables {s}") for s in TABLE_STATUSES)
        )
    )
    return counts.unpivot("db_id", None, "category", "table_count")


def column_diff(
    dumps: DataFrame, ignored_columns: Sequence[str] = IGNORED_COLUMNS
) -> DataFrame:
    """Return column additions, removals and type changes for tables present on both sides."""
    on_both_sides = bool_or(col("side") == OLD) & bool_or(col("side") == NEW)
    shared_tables = (
        select_column_rows(dumps).groupBy(*TABLE_KEY).agg(on_both_sides.alias("shared"))
    )
    changes = pair_columns(dumps).withColumn(
        "status", _classify_column_change(ignored_columns)
    )
    details = when(
        col("status") == "Changed",
        concat(lit("Changed from "), "old.data_type", lit(" to "), "new.data_type"),
    ).otherwise(concat(lit("Type: "), coalesce("old.data_type", "new.data_type")))
    return join_aggregated(
        changes.filter(col("status").isNotNull()),
        shared_tables.filter("shared"),
        TABLE_KEY,
    ).select(*TABLE_KEY, "column_name", "status", details.alias("details"))


def object_diff(dumps: DataFrame) -> DataFrame:
    """Return added, removed and modified objects. Sequences are never reported as modified."""
    keys = ["db_id", "kind", "table_name", "name"]
    old_definition = col("old.definition")
    new_definition = col("new.definition")
    definition_changed = (col("kind") != "sequence") & ~old_definition.eqNullSafe(
        new_definition
    )
    return (
        pair_old_and_new(select_object_rows(dumps), keys, ["definition"])
        .select(
            *keys,
            _classify_change(definition_changed, "Modified").alias("status"),
            old_definition.alias("old_definition"),
            new_definition.alias("new_definition"),
        )
        .filter(col("status").isNotNull())
    )


def missing_modules(dumps: DataFrame) -> DataFrame:
    """Return the modules in use in each old database but not in its new counterpart."""
    only_in_old = bool_or(col("side") == OLD) & ~bool_or(col("side") == NEW)
    return (
        with_fields(select_all_records(dumps, [MODULE_TABLE]))
        .filter(
            text_field("state").isin(*MODULE_STATES_IN_USE)
            & text_field("name").isNotNull()
        )
        .groupBy("db_id", text_field("name").alias("module"))
        .agg(only_in_old.alias("missing"))
        .filter("missing")
        .drop("missing")
    )


def compute_sequence_restarts(ids: DataFrame, table_key: Sequence[str]) -> DataFrame:
    """Compute each table's maximum `id` and the restart value for its sequence.

    The restart value is marked as used, so the next generated id is `restart_value` + 1.
    """
    max_id = or_default(F.max("id"), 0)
    return ids.groupBy(*table_key).agg(
        concat("table_name", lit("_id_seq")).alias("sequence_name"),
        max_id.alias("max_id"),
        (max_id + 1).alias("restart_value"),
        (max_id + 2).alias("next_id"),
    )


def id_high_water_marks(dumps: DataFrame) -> DataFrame:
    """Apply `compute_sequence_restarts` to every table with an `id` column, on both sides."""
    tables_with_id = (
        select_column_rows(dumps)
        .filter(col("column_name") == "id")
        .select(*_SIDE_TABLE_KEY)
    )
    max_ids = (
        filter_well_formed(select_all_records(dumps))
        .groupBy(*_SIDE_TABLE_KEY)
        .agg(F.max("id").alias("id"))
    )
    tables = tables_with_id.distinct().join(max_ids, _SIDE_TABLE_KEY, "left")
    return compute_sequence_restarts(tables, _SIDE_TABLE_KEY)
