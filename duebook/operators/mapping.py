"""Generate each table's migration spec from its old and new catalogs.

A spec lists every column and foreign key of its table, so these are aggregated into one row per
table. The size of that row is bounded by the database's per-table limits on columns and keys.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_intersect,
    array_join,
    array_union,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    flatten,
    forall,
    lit,
    map_from_entries,
    map_keys,
    parse_json,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    when,
)

from duebook.functions import variants as V
from duebook.functions.text import or_unknown
from duebook.operators.catalog import IGNORED_COLUMNS, pair_columns, get_table_modules
from duebook.operators.records import NEW, OLD, TABLE_KEY
from duebook.operators.relationships import BRIDGE_KEY_COUNT, parse_foreign_keys
from duebook.plans.lineage import evaluate_once

INTEGER_TYPE_PATTERN = r"(?i)\A(integer|bigint|smallint)\z"

# Default value for a new NOT NULL column until the spec is edited manually.
PLACEHOLDER = ""

# Maps each summary column to the spec section (a map of name to details) whose keys it lists.
OUTLINE_SECTIONS = {
    "unchanged_fields": "unchanged_fields",
    "changed_fields": "changed_fields",
    "added_fields": "added_fields",
    "removed_fields": "removed_fields",
    "default_fields": "default_field_mapping",
    "normal_mapping": "normal_mapping",
    "many2one_mapping": "many2one_mapping",
    "one2many_mapping": "one2many_mapping",
    "many2many_mapping": "many2many_mapping",
}


def _get_shared_tables(dumps: DataFrame, ignored_columns: Sequence[str]) -> DataFrame:
    """Return tables present on both sides, with their `module` and name-sorted `columns` and `keys`."""
    name = col("column_name")
    is_included = ~name.isin(list(ignored_columns))
    column = when(is_included, struct(name.alias("name"), OLD, NEW))
    integer_column_name = when(
        is_included & col("new.data_type").rlike(INTEGER_TYPE_PATTERN), name
    )
    table_columns = (
        pair_columns(dumps)
        .groupBy(*TABLE_KEY)
        .agg(
            sort_array(collect_list(column)).alias("columns"),
            collect_list(integer_column_name).alias("integer_columns"),
            ((count(OLD) > 0) & (count(NEW) > 0)).alias("on_both_sides"),
        )
    )
    local_columns = F.filter(
        "local_columns", lambda local_name: ~local_name.isin(list(ignored_columns))
    )
    foreign_key = struct(
        "name", local_columns.alias("local_columns"), "target_table", "target_columns"
    )
    foreign_keys = (
        parse_foreign_keys(dumps)
        .groupBy(*TABLE_KEY)
        .agg(collect_list(foreign_key).alias("keys"))
    )
    modules = get_table_modules(dumps.filter(col("side") == NEW))
    return (
        table_columns.filter("on_both_sides")
        .join(foreign_keys, list(TABLE_KEY), "left")
        .join(modules, list(TABLE_KEY), "left")
        .withColumn("keys", sort_array(coalesce("keys", array())))
    )


def _build_section(
    items: Column | str, to_entry: Callable[[Column], Sequence[Column]]
) -> Column:
    """Build a map from the (name, details) pair that `to_entry` returns for each item."""
    return map_from_entries(transform(items, lambda item: struct(*to_entry(item))))


def _deduplicate_keep_last(array_col: str, key_field: str) -> Column:
    """Deduplicate an array of structs by `key_field`, keeping the last occurrence."""
    keys = col(array_col)[key_field]

    def is_last(item: Column, index: Column) -> Column:
        return ~array_contains(F.slice(keys, index + 2, size(keys)), item[key_field])

    return F.filter(array_col, is_last)


def _shared_columns() -> Column:
    return F.filter(
        "columns", lambda column: column[OLD].isNotNull() & column[NEW].isNotNull()
    )


def _build_column_sections() -> dict[str, Column]:
    def has_same_type(column: Column) -> Column:
        return column[OLD]["data_type"].eqNullSafe(column[NEW]["data_type"])

    def to_old_type_entry(column: Column) -> tuple[Column, Column]:
        return column["name"], column[OLD]["data_type"]

    def to_type_change_entry(column: Column) -> tuple[Column, Column]:
        types = (column[side]["data_type"].alias(f"{side}_type") for side in (OLD, NEW))
        return column["name"], struct(*types)

    added = F.filter("columns", lambda column: column[OLD].isNull())
    removed = F.filter("columns", lambda column: column[NEW].isNull())
    type_changed = F.filter(_shared_columns(), lambda column: ~has_same_type(column))
    required = F.filter(added, lambda column: column[NEW]["not_null"])
    return {
        "unchanged_fields": _build_section(
            F.filter(_shared_columns(), has_same_type), to_old_type_entry
        ),
        "changed_fields": _build_section(type_changed, to_type_change_entry),
        "added_fields": _build_section(
            added, lambda column: (column["name"], column[NEW])
        ),
        "removed_fields": _build_section(removed, to_old_type_entry),
        "default_field_mapping": _build_section(
            required["name"], lambda name: (name, lit(PLACEHOLDER))
        ),
    }


def _with_parent_keys(tables: DataFrame) -> DataFrame:
    """Add `parent_keys` (foreign keys to parent tables) and `integer_links` (their integer columns)."""
    parent_keys = F.filter(
        "keys",
        lambda key: key["target_table"].isNotNull()
        & (size("keys") != BRIDGE_KEY_COUNT),
    )

    def to_integer_links(key: Column) -> Column:
        integer_columns = array_intersect(key["local_columns"], "integer_columns")
        return transform(integer_columns, lambda name: key.withField("column", name))

    integer_links = flatten(transform(parent_keys, to_integer_links))
    return evaluate_once(tables, parent_keys=parent_keys, integer_links=integer_links)


def _build_relationship_sections() -> dict[str, Column]:
    table = col("table_name")

    def many_to_one(link: Column) -> tuple[Column, Column]:
        return link["column"], struct(
            lit("many2one").alias("relationship_type"),
            link["target_table"].alias("referenced_table"),
            array(link["target_columns"]).alias("referenced_column"),
        )

    def one_to_many(key: Column) -> tuple[Column, Column]:
        return concat_ws("_to_", key["target_table"], table), struct(
            lit("one2many").alias("relationship_type"),
            key["target_table"].alias("parent_table"),
            table.alias("child_table"),
            key["local_columns"].alias("child_columns"),
        )

    def many_to_many(target_tables: Column) -> tuple[Column, Column]:
        return array_join(target_tables, "_to_"), struct(
            lit("many2many").alias("relationship_type"),
            table.alias("bridge_table"),
            target_tables[0].alias("table_a"),
            target_tables[1].alias("table_b"),
        )

    def is_valid_bridge(target_tables: Column) -> Column:
        return (size(target_tables) == BRIDGE_KEY_COUNT) & forall(
            target_tables, lambda target: target.isNotNull()
        )

    bridges = F.filter(array("keys.target_table"), is_valid_bridge)
    copied_columns = array_except(
        array_union(_shared_columns()["name"], flatten("parent_keys.local_columns")),
        "integer_links.column",
    )
    return {
        "normal_mapping": _build_section(
            sort_array(copied_columns), lambda name: (name, name)
        ),
        "many2one_mapping": _build_section(
            _deduplicate_keep_last("integer_links", "column"), many_to_one
        ),
        "one2many_mapping": _build_section(
            _deduplicate_keep_last("parent_keys", "target_table"), one_to_many
        ),
        "many2many_mapping": _build_section(bridges, many_to_many),
        "relationships": F.filter("keys", lambda key: key["target_table"].isNotNull()),
    }


def generate_specs(
    dumps: DataFrame, ignored_columns: Sequence[str] = IGNORED_COLUMNS
) -> DataFrame:
    """Generate a JSON row migration `spec` for each table present on both sides of a database.

    Shared columns are copied unchanged. Integer foreign key columns are listed separately with the
    tables they reference, except in bridge tables. New NOT NULL columns get a placeholder default.
    """
    sections = {
        "db_id": col("db_id"),
        "table": col("table_name"),
        "module": or_unknown("module"),
        **_build_column_sections(),
        **_build_relationship_sections(),
    }
    spec = struct(*(section.alias(name) for name, section in sections.items()))
    spec_json = to_json(spec, {"ignoreNullFields": "false"})
    return _with_parent_keys(_get_shared_tables(dumps, ignored_columns)).select(
        *TABLE_KEY, spec_json.alias("spec")
    )


def summarize_specs(specs: DataFrame) -> DataFrame:
    """Return the sorted keys of each section in the generated specs."""

    def get_section_keys(section: str) -> Column:
        return sort_array(map_keys(V.get_members("parsed", f"$.{section}")))

    parsed = evaluate_once(specs, parsed=parse_json("spec"))
    return parsed.select(
        *TABLE_KEY,
        *(
            get_section_keys(section).alias(name)
            for name, section in OUTLINE_SECTIONS.items()
        ),
    )
