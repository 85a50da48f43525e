"""Derive table relationships, change reports and a dependency-safe load order from foreign keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    format_string,
    inline,
    lit,
    max_by,
    regexp_extract,
    split,
    struct,
    transform,
    when,
)

from duebook.functions.text import null_if_empty, or_default, strip_to_null
from duebook.operators.catalog import (
    IGNORED_COLUMNS,
    column_diff,
    select_column_rows,
    object_diff,
)
from duebook.operators.records import NEW, OLD, TABLE_KEY
from duebook.plans.components import (
    MAX_EDGES_IN_TASK,
    find_strongly_connected_components,
)
from duebook.plans.joins import join_aggregated
from duebook.plans.lineage import materialize

# Match the clauses of a definition such as `FOREIGN KEY (a, b) REFERENCES other(x, y)`.
_FOREIGN_KEY_PATTERN = r"(?i)FOREIGN KEY\s*\(([^)]+)\)"
_REFERENCES_PATTERN = r"(?i)\bREFERENCES\s+([^\s(]+)\s*\(([^)]+)\)"

# A table with exactly this many foreign keys is treated as a many-to-many bridge table.
BRIDGE_KEY_COUNT = 2
NO_COLUMN = "N/A"


def _select_foreign_key_rows(dumps: DataFrame, *sides: str) -> DataFrame:
    return dumps.filter(
        (col("kind") == "foreign_key")
        & col("side").isin(*sides)
        & col("table_name").isNotNull()
    )


def _parse_target_table(definition: Column | str) -> Column:
    return null_if_empty(regexp_extract(definition, _REFERENCES_PATTERN, 1))


def _parse_target_columns(definition: Column | str) -> Column:
    return null_if_empty(regexp_extract(definition, _REFERENCES_PATTERN, 2))


def parse_foreign_keys(dumps: DataFrame, side: str = NEW) -> DataFrame:
    """Parse the distinct foreign keys on one side. A truncated definition has a null target."""
    raw_columns = split(
        null_if_empty(regexp_extract("definition", _FOREIGN_KEY_PATTERN, 1)), ","
    )
    local_columns = transform(
        raw_columns, lambda name: or_default(strip_to_null(name), "")
    )
    return (
        _select_foreign_key_rows(dumps, side)
        .select(*TABLE_KEY, "name", "definition")
        .distinct()
        .select(
            *TABLE_KEY,
            "name",
            coalesce(local_columns, array()).alias("local_columns"),
            _parse_target_table("definition").alias("target_table"),
            _parse_target_columns("definition").alias("target_columns"),
        )
    )


def build_relationship_graph(dumps: DataFrame) -> DataFrame:
    """Build the many-to-one, one-to-many and many-to-many edges between the new side's tables."""
    foreign_keys = parse_foreign_keys(dumps)
    bridges = (
        foreign_keys.groupBy(*TABLE_KEY)
        .agg(
            count("*").alias("key_count"),
            F.min("name").alias("first_key"),
            max_by("target_table", "name").alias("second_target"),
        )
        .filter(col("key_count") == BRIDGE_KEY_COUNT)
    )

    def build_edge(*values: Column | str | None) -> Column:
        names = (
            "relationship_type",
            "table_a",
            "column_a",
            "table_b",
            "column_b",
            "bridge_table",
        )
        return struct(
            *(lit(value).cast("string").alias(n) for value, n in zip(values, names))
        )

    table = col("table_name")
    target = col("target_table")
    second_target = col("second_target")
    local_columns = array_join("local_columns", ", ")
    edges = array(
        build_edge(
            "Many-to-One", table, local_columns, target, col("target_columns"), None
        ),
        when(
            col("first_key").isNull(),
            build_edge("One-to-Many", target, NO_COLUMN, table, local_columns, None),
        ),
        when(
            (col("name") == col("first_key")) & second_target.isNotNull(),
            build_edge(
                "Many-to-Many", target, NO_COLUMN, second_target, NO_COLUMN, table
            ),
        ),
    )
    with_bridges = join_aggregated(
        foreign_keys.filter(target.isNotNull()), bridges, TABLE_KEY, "left"
    )
    return with_bridges.select("db_id", inline(array_compact(edges)))


def fk_change_report(
    dumps: DataFrame, ignored_columns: Sequence[str] = IGNORED_COLUMNS
) -> DataFrame:
    """Report column and foreign key changes, labelling each key with its cardinality and target.

    A foreign key is many-to-many if its table is a bridge table on either side.
    """
    foreign_keys = _select_foreign_key_rows(dumps, OLD, NEW)
    old_count, new_count = (count_if(col("side") == side) for side in (OLD, NEW))
    bridge_flags = (
        foreign_keys.select(*TABLE_KEY, "side", "name")
        .distinct()
        .groupBy(*TABLE_KEY)
        .agg(lit(BRIDGE_KEY_COUNT).isin(old_count, new_count).alias("is_bridge"))
    )
    definition = when(col("status") == "Removed", col("old_definition")).otherwise(
        col("new_definition")
    )
    target = _parse_target_table(definition)
    details = concat_ws(
        " → ",
        when(col("is_bridge"), "Many-to-Many Relationship").otherwise(
            "Many-to-One Relationship"
        ),
        when(
            target.isNotNull(),
            format_string(
                "References %s(%s)", target, _parse_target_columns(definition)
            ),
        ),
    )

    def to_report_rows(
        changes: DataFrame, change_type: str, name_column: str
    ) -> DataFrame:
        label_columns = (
            lit(change_type).alias("change_type"),
            col(name_column).alias("field_name"),
        )
        return changes.select(*TABLE_KEY, *label_columns, "details", "status")

    fk_changes = join_aggregated(
        object_diff(foreign_keys), bridge_flags, TABLE_KEY
    ).withColumn("details", details)
    return to_report_rows(
        column_diff(dumps, ignored_columns), "Column", "column_name"
    ).unionByName(to_report_rows(fk_changes, "Foreign Key", "name"))


def migration_load_order(
    dumps: DataFrame, max_edges_in_task: int = MAX_EDGES_IN_TASK
) -> DataFrame:
    """Assign each new-side table a load `wave` so that it loads after the tables it references.

    Tables with direct or transitive circular references form one `load_group` and share a wave.
    """
    tables = (
        select_column_rows(dumps)
        .filter(col("side") == NEW)
        .select(*TABLE_KEY)
        .distinct()
    )
    edges = _select_foreign_key_rows(dumps, NEW).select(
        *TABLE_KEY, _parse_target_table("definition")
    )
    edges = edges.toDF("graph", "source", "target")
    for endpoint in ("source", "target"):
        edges = join_aggregated(
            edges, tables.toDF("graph", endpoint), ["graph", endpoint], "left_semi"
        )

    components = find_strongly_connected_components(edges, max_edges_in_task).toDF(
        *TABLE_KEY, "load_group", "wave"
    )
    components = materialize(components)
    group_sizes = components.groupBy("db_id", "load_group").agg(
        count("*").cast("int").alias("group_size")
    )
    load_groups = join_aggregated(components, group_sizes, ["db_id", "load_group"])
    return tables.join(load_groups, list(TABLE_KEY), "left").select(
        *TABLE_KEY,
        coalesce("load_group", "table_name").alias("load_group"),
        or_default("group_size", 1).alias("group_size"),
        or_default("wave", 0).alias("wave"),
    )
