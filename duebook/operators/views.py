"""Search records and find the stored views that depend on a removed field."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_contains, col, desc, explode, lit

from duebook.operators.records import (
    RECORD_KEY,
    TABLE_KEY,
    integer_field,
    text_field,
    with_fields,
    deduplicate_records,
)
from duebook.plans.ancestors import find_nearest_marked_ancestor
from duebook.plans.keyed import get_top_n_per_group, union_all
from duebook.plans.lineage import materialize

VIEW_TABLE = "ir_ui_view"

# The columns that hold a view's current and previous markup.
MARKUP_COLUMNS = ("arch_db", "arch_prev")


def contains_term(
    term: Column | str, columns: Sequence[str] = MARKUP_COLUMNS
) -> Column:
    """Check whether any of the given record columns contains `term` as a literal substring."""
    return reduce(
        or_, (text_field(name).contains(term) for name in columns)
    ).eqNullSafe(True)


def record_search(
    records_df: DataFrame, condition: Column, limit_per_table: int | None = None
) -> DataFrame:
    """Return the records that match `condition`, with their parsed `fields`.

    `condition` is a predicate such as `contains_term` or a `field` comparison. If `limit_per_table`
    is set, only that many matches are kept per database and table, highest ids first.
    """
    matches_df = deduplicate_records(
        with_fields(records_df).filter(condition).select(*RECORD_KEY, "definition")
    )
    if limit_per_table is not None:
        matches_df = get_top_n_per_group(
            matches_df, TABLE_KEY, [desc("id")], limit_per_table
        ).drop("position")
    return with_fields(matches_df)


def _get_view_inheritance(views_df: DataFrame, terms: Sequence[str]) -> DataFrame:
    """Return distinct views with their parent id and the terms found in their markup."""
    return (
        with_fields(views_df)
        .select(
            "db_id",
            col("id").alias("view_id"),
            text_field("name").alias("view_name"),
            integer_field("inherit_id").alias("inherit_id"),
            F.filter(_build_terms_array(terms), lambda term: contains_term(term)).alias(
                "mentioned"
            ),
        )
        .distinct()
    )


def _build_terms_array(terms: Sequence[str]) -> Column:
    return lit(sorted(set(terms))).cast("array<string>")


def find_dependents_by_depth(
    views_df: DataFrame, terms: Sequence[str], max_depth: int = 2
) -> DataFrame:
    """Find the views that contain each term (depth 0) and their descendants up to `max_depth`.

    A view is returned once for each depth at which it is reached.
    """
    graph_df = materialize(_get_view_inheritance(views_df, terms))
    view_columns = ("view_id", "view_name", "inherit_id")
    levels = [graph_df.withColumn("term", explode("mentioned"))]
    for _ in range(max_depth):
        parents_df = levels[-1].select(
            "db_id", "term", col("view_id").alias("inherit_id")
        )
        levels.append(graph_df.join(parents_df, ["db_id", "inherit_id"]))
    return union_all(
        level_df.select("db_id", "term", lit(depth).alias("depth"), *view_columns)
        for depth, level_df in enumerate(levels)
    )


def find_transitive_dependents(views_df: DataFrame, terms: Sequence[str]) -> DataFrame:
    """Find the views that contain each term and their descendants at any depth.

    `source_view_id` is the nearest view that contains the term, and `depth` is the distance to it.
    """
    nodes_df = (
        _get_view_inheritance(views_df, terms)
        .withColumnsRenamed({"view_id": "id", "inherit_id": "parent_id"})
        .withColumn("term", explode(_build_terms_array(terms)))
        .withColumn("marked", array_contains("mentioned", col("term")))
    )
    return find_nearest_marked_ancestor(nodes_df, ["db_id", "term"]).select(
        "db_id",
        "term",
        col("id").alias("view_id"),
        col("target_id").alias("source_view_id"),
        col("distance").cast("int").alias("depth"),
    )
