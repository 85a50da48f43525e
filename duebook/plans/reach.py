"""Multi-source breadth-first search: the minimum hop count from the seeds to each reachable node.

Edges are sorted by source and split into blocks of bounded size. In each superstep, every block
with a source node on the frontier is fully traversed within one task, and only paths that leave
the block wait for the next superstep. A long chain of nodes in one block therefore takes one
superstep instead of one per edge, while a graph of any size or skew is distributed across tasks.
"""

from __future__ import annotations

import heapq
from collections import defaultdict

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, col, lit, monotonically_increasing_id

from duebook.plans.lineage import materialize, scratch_tables, spread
from duebook.plans.tasks import register_pickle_by_value

register_pickle_by_value(__name__)

MAX_EDGES_PER_BLOCK = 100_000


def _search_block(entries: pa.Table, edges: pa.Table) -> pa.Table:
    """Return the depth of each node reachable from the block's entry nodes, whose depths vary."""
    successors = defaultdict(list)
    for source, target in zip(edges["source"].to_pylist(), edges["target"].to_pylist()):
        successors[source].append(target)
    queue = sorted(zip(entries["depth"].to_pylist(), entries["node"].to_pylist()))
    depths = {}
    while queue:
        depth, node = heapq.heappop(queue)
        for target in successors.pop(node, ()):
            if target not in depths:
                depths[target] = depth + 1
                heapq.heappush(queue, (depth + 1, target))
    schema = entries.select(["node", "depth"]).schema
    return pa.table([list(depths), list(depths.values())], schema=schema)


def compute_bfs_depths(
    seeds: DataFrame, edges: DataFrame, block_size: int = MAX_EDGES_PER_BLOCK
) -> DataFrame:
    """Return each `node` reachable from a seed with its `depth`, including the seeds at depth 0.

    `seeds` has a `node` column, and `edges` has `source` and `target`. Node ids must be all numeric
    or all strings. Cycles and duplicate rows do not affect the result.
    """
    with scratch_tables(edges.sparkSession) as materialize_step:
        block_id = call_function("div", monotonically_increasing_id(), lit(block_size))
        sorted_edges = edges.select("source", "target").sort("source", "target")
        blocks = materialize_step(sorted_edges.withColumn("block", block_id))
        min_depths = frontier = materialize_step(
            seeds.select("node").distinct().withColumn("depth", lit(0))
        )
        while not frontier.isEmpty():
            block_sources = blocks.select(col("source").alias("node"), "block")
            entries = materialize_step(block_sources.join(frontier, "node").distinct())
            active_blocks = blocks.join(
                entries.select("block").distinct(), "block", "left_semi"
            )
            left, right = (
                spread(df, "block").groupBy("block") for df in (entries, active_blocks)
            )
            candidate_depths = left.cogroup(right).applyInArrow(
                _search_block, min_depths.schema
            )
            frontier = materialize_step(
                candidate_depths.groupBy("node")
                .agg(F.min("depth").alias("depth"))
                .join(min_depths.withColumnRenamed("depth", "known"), "node", "left")
                .filter("known IS NULL OR depth < known")
                .drop("known")
            )
            min_depths = materialize_step(
                min_depths.join(frontier, "node", "left_anti").unionByName(frontier)
            )
        return materialize(min_depths)
