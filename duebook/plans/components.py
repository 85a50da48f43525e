"""Strongly connected components of many directed graphs, and their dependency depth.

Edges have `graph`, `source` and `target` columns. The edges of each graph are counted first. A
graph within the size limit is solved in a single task, in linear time. A larger one is solved with
distributed joins and is never collected into one task. Both strategies give the same result.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    explode,
    greatest,
    least,
    lit,
    struct,
    when,
)

from duebook.plans.joins import join_aggregated
from duebook.plans.keyed import union_all
from duebook.plans.lineage import materialize
from duebook.plans.parallel import run_concurrently
from duebook.plans.tasks import flat_map, register_pickle_by_value

register_pickle_by_value(__name__)

# At this limit, a graph's collected edges form a row of about 15 MB and take a few seconds to solve.
MAX_EDGES_IN_TASK = 200_000

_NODE_KEYS = ["graph", "node"]


def _dfs_postorder(
    start: str, adjacency: Mapping[str, list[str]], visited: set[str]
) -> list[str]:
    """Return unvisited nodes reachable from `start` in DFS post-order, adding them to `visited`."""
    if start in visited:
        return []
    visited.add(start)
    postorder = []
    stack = [(start, iter(adjacency[start]))]
    while stack:
        neighbour = next((node for node in stack[-1][1] if node not in visited), None)
        if neighbour is None:
            postorder.append(stack.pop()[0])
        else:
            visited.add(neighbour)
            stack.append((neighbour, iter(adjacency[neighbour])))
    return postorder


def _solve_in_task(graph: str, edges: Iterable[list[str]]) -> Iterator[tuple]:
    """Run Kosaraju's algorithm, yielding each component's nodes in reverse topological order."""
    successors = defaultdict(list)
    predecessors = defaultdict(list)
    for source, target in edges:
        successors[source].append(target)
        predecessors[target].append(source)

    visited, assigned, depths = set(), set(), {}
    order = [
        node
        for start in [*successors, *predecessors]
        for node in _dfs_postorder(start, predecessors, visited)
    ]
    for members in filter(
        None, (_dfs_postorder(node, successors, assigned) for node in reversed(order))
    ):
        successor_depths = (
            depths[target]
            for node in members
            for target in successors[node]
            if target in depths
        )
        depth = max(successor_depths, default=-1) + 1
        component = min(members)
        for node in members:
            depths[node] = depth
            yield graph, node, component, depth


def _get_nodes(edges: DataFrame) -> DataFrame:
    return edges.select(
        "graph", explode(array("source", "target")).alias("node")
    ).distinct()


def _join_node_labels(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Join each endpoint's `label` onto the edges as `source_label` and `target_label`."""
    for endpoint in ("source", "target"):
        endpoint_labels = labels.select("graph", "node", "label").toDF(
            "graph", endpoint, f"{endpoint}_label"
        )
        edges = join_aggregated(edges, endpoint_labels, ["graph", endpoint])
    return edges


def _compute_reachability(edges: DataFrame) -> DataFrame:
    """Compute each node's `lowest` reachable node and the `length` of its longest walk.

    `endless` is true for nodes that can reach a cycle. Uses pointer jumping: each node also reads
    the state of `far`, the end of its longest known walk, which doubles that walk on every
    iteration. The number of iterations is therefore logarithmic in the length of a chain.
    """
    max_edge_count = edges.groupBy("graph").count().agg(F.max("count")).first()[0] or 0
    node = col("node")
    lowest = col("lowest")
    length = col("length")
    state = _get_nodes(edges).withColumns(
        {"lowest": node, "far": node, "length": lit(0).cast("long")}
    )
    while True:
        shortcut_edges = state.filter(length > 1).select(
            "graph", "node", "far", "length"
        )
        weighted_edges = edges.select(
            "graph", "source", "target", lit(1).alias("step")
        ).union(shortcut_edges)
        candidate_length = least(col("step") + length, lit(max_edge_count + 1)).alias(
            "length"
        )
        candidates = (
            join_aggregated(
                weighted_edges,
                state.withColumnRenamed("node", "target"),
                ["graph", "target"],
            )
            .groupBy("graph", col("source").alias("node"))
            .agg(
                F.min(lowest).alias("offer"),
                F.max(struct(candidate_length, "far")).alias("walk"),
            )
        )
        is_longer = col("walk.length") > length
        state = materialize(
            state.join(candidates, _NODE_KEYS, "left").select(
                *_NODE_KEYS,
                least(lowest, "offer").alias("lowest"),
                when(is_longer, col("walk.far")).otherwise(col("far")).alias("far"),
                greatest(length, "walk.length").alias("length"),
                (is_longer | (col("offer") < lowest)).alias("changed"),
            )
        )
        if state.filter("changed").isEmpty():
            return state.select(
                *_NODE_KEYS, lowest, length, (length > max_edge_count).alias("endless")
            )


def _find_components_by_joins(edges: DataFrame) -> DataFrame:
    """Label each node with the lowest node of its component, using forward-backward colouring.

    A node's colour is the pair of its lowest descendant and lowest ancestor. When the two match,
    that value is its component label. A node whose walks are finite in either direction cannot be
    on a cycle, nor can an edge between different colours, so both are pruned on each iteration.
    """
    label_dfs = [_get_nodes(edges).withColumn("label", col("node"))]
    while not edges.isEmpty():
        reversed_edges = edges.select("graph", "target", "source").toDF(
            "graph", "source", "target"
        )
        reachability_dfs = run_concurrently(
            edges.sparkSession, _compute_reachability, [edges, reversed_edges]
        )
        forward, backward = (
            reachability.filter("endless").select(
                *_NODE_KEYS, col("lowest").alias(name)
            )
            for name, reachability in zip(("ahead", "behind"), reachability_dfs)
        )
        colours = forward.join(backward, _NODE_KEYS)
        is_resolved = col("ahead") == col("behind")
        label_dfs.append(
            colours.filter(is_resolved).select(*_NODE_KEYS, col("ahead").alias("label"))
        )
        unresolved = colours.filter(~is_resolved).withColumn(
            "label", struct("ahead", "behind")
        )
        remaining_edges = _join_node_labels(edges, unresolved).filter(
            col("source_label") == col("target_label")
        )
        edges = materialize(remaining_edges.select("graph", "source", "target"))
    return materialize(
        union_all(label_dfs).groupBy(*_NODE_KEYS).agg(F.min("label").alias("label"))
    )


def _solve_by_joins(edges: DataFrame) -> DataFrame:
    components = _find_components_by_joins(edges)
    condensation_edges = materialize(
        _join_node_labels(edges, components)
        .select("graph", "source_label", "target_label")
        .toDF("graph", "source", "target")
        .filter(col("source") != col("target"))
        .distinct()
    )
    depths = _compute_reachability(condensation_edges).select(
        "graph",
        col("node").alias("component"),
        col("length").cast("int").alias("depth"),
    )
    nodes = components.withColumnRenamed("label", "component")
    return join_aggregated(nodes, depths, ["graph", "component"], "left").fillna(
        {"depth": 0}
    )


def find_strongly_connected_components(
    edges: DataFrame, max_edges_in_task: int = MAX_EDGES_IN_TASK
) -> DataFrame:
    """Return the `component` and `depth` of each `node` that has an edge.

    Graph and node ids are strings. A component is identified by its lowest node. Its depth is 0 if
    it has no edges to other components, and otherwise one more than that of its deepest successor.
    """
    edges = materialize(edges.select("graph", "source", "target").distinct())
    large_graphs = (
        edges.groupBy("graph").count().filter(col("count") > max_edges_in_task)
    )
    results = []
    if not large_graphs.isEmpty():
        results.append(
            _solve_by_joins(
                materialize(join_aggregated(edges, large_graphs, "graph", "semi"))
            )
        )
        edges = join_aggregated(edges, large_graphs, "graph", "anti")
    small_graphs = edges.groupBy("graph").agg(
        collect_list(array("source", "target")).alias("edges")
    )
    schema = "graph string, node string, component string, depth int"
    return union_all([flat_map(small_graphs, _solve_in_task, schema), *results])
