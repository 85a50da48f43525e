"""Traverse parent-child hierarchies of any depth using pointer jumping (Wyllie, 1979)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_and, bool_or, col, struct, when

from duebook.plans.keyed import union_all
from duebook.plans.lineage import materialize


def find_nearest_marked_ancestor(
    nodes_df: DataFrame, scope_columns: Sequence[str] = ()
) -> DataFrame:
    """Find each node's nearest marked ancestor, including the node itself.

    `nodes_df` has `id`, `parent_id`, a boolean `marked`, and the `scope_columns` within which ids
    are unique. Returns the scope columns, `id`, `target_id` and `distance` for each node that
    reaches a marked node.

    In each iteration, an unresolved node adopts its target's pointer, doubling the distance
    covered, so a chain of length n needs about log2(n) joins. If an iteration resolves no nodes, no
    later one can: the remaining nodes lead to a cycle or a chain with no marked node.
    """
    is_marked = col("marked")
    is_resolved = col("arrived")
    distance = col("distance")
    pointers_df = materialize(
        nodes_df.select(
            *scope_columns,
            "id",
            when(is_marked, col("id")).otherwise(col("parent_id")).alias("target_id"),
            when(is_marked, 0).otherwise(1).cast("long").alias("distance"),
            is_marked.eqNullSafe(True).alias("arrived"),
        ).filter(col("target_id").isNotNull())
    )
    resolved_dfs = [pointers_df.filter(is_resolved)]
    while True:
        unresolved_df = pointers_df.filter(~is_resolved)
        next_hop_df = union_all([*resolved_dfs, unresolved_df]).select(
            *scope_columns,
            col("id").alias("target_id"),
            struct("target_id", "distance", "arrived").alias("onward"),
        )
        pointers_df = materialize(
            unresolved_df.join(next_hop_df, [*scope_columns, "target_id"]).select(
                *scope_columns,
                "id",
                "onward.target_id",
                (distance + col("onward.distance")).alias("distance"),
                "onward.arrived",
            )
        )
        resolved_dfs.append(pointers_df.filter(is_resolved))
        any_resolved, all_resolved = pointers_df.agg(
            bool_or(is_resolved), bool_and(is_resolved)
        ).first()
        if all_resolved or not any_resolved:
            return union_all(resolved_dfs).drop("arrived")
