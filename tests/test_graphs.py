from __future__ import annotations

import random
from functools import cache
from unittest.mock import Mock

import pytest

from duebook.plans import components
from duebook.plans.ancestors import find_nearest_marked_ancestor
from duebook.plans.components import find_strongly_connected_components
from tests.support import to_multiset


def reference_nearest_marked_ancestors(nodes):
    by_id = {(scope, key): (parent, marked) for scope, key, parent, marked in nodes}
    for scope, start in by_id:
        node, visited = start, set()
        while (scope, node) in by_id and node not in visited:
            parent, marked = by_id[scope, node]
            if marked:
                yield scope, start, node, len(visited)
                break
            visited.add(node)
            node = parent


def test_nearest_marked_ancestors_match_reference_traversal(spark):
    rng = random.Random(5)
    nodes = [
        (
            f"random {scope}",
            key,
            rng.choice([None, *range(65)]),
            rng.random() < 0.05 or None,
        )
        for scope in range(20)
        for key in range(60)
    ]
    nodes += [("long line", key, key + 1, key == 300) for key in range(310)]
    nodes += [("unmarked loop", key, (key + 1) % 7, False) for key in range(7)]
    nodes_df = spark.createDataFrame(
        nodes, "scope string, id long, parent_id long, marked boolean"
    )
    assert to_multiset(
        find_nearest_marked_ancestor(nodes_df, ["scope"])
    ) == to_multiset(reference_nearest_marked_ancestors(nodes))


def reference_components(graph, edges):
    reachable = {node: {node} for edge in edges for node in edge}
    for _ in reachable:
        for source, target in edges:
            reachable[source] |= reachable[target]
    component = {
        node: min(n for n in reachable[node] if node in reachable[n])
        for node in reachable
    }

    @cache
    def compute_depth(name):
        successors = {component[b] for a, b in edges if component[a] == name} - {name}
        return max(map(compute_depth, successors), default=-1) + 1

    return [
        (graph, node, name, compute_depth(name)) for node, name in component.items()
    ]


@pytest.mark.parametrize("limit", [1000, 9], ids=["in tasks", "larger graphs by joins"])
def test_components_and_depths_match_transitive_closure_reference(spark, limit):
    rng = random.Random(11)
    graphs = {
        str(size): [tuple(rng.choices("abcdefghZé", k=2)) for _ in range(size)]
        for size in range(1, 30)
    }
    edges = [(graph, *edge) for graph, pairs in graphs.items() for edge in pairs]
    expected = [row for graph in graphs.items() for row in reference_components(*graph)]
    edges_df = spark.createDataFrame(edges, ["graph", "source", "target"])
    assert to_multiset(
        find_strongly_connected_components(edges_df, limit)
    ) == to_multiset(expected)


def test_long_chain_does_not_exceed_recursion_limit(spark):
    chain_df = spark.range(5000).selectExpr(
        "'g' graph", "string(id + 1) source", "string(id) target"
    )
    assert all(
        row.depth == int(row.node)
        for row in find_strongly_connected_components(chain_df).collect()
    )


def test_join_strategy_resolves_long_chain_in_logarithmic_iterations(
    spark, monkeypatch
):
    monkeypatch.setattr(components, "materialize", Mock(wraps=components.materialize))
    nodes = list(map(str, random.Random(2).sample(range(1001), 1001)))
    edges = [("g", source, target) for source, target in zip(nodes[1:], nodes)]
    components_df = find_strongly_connected_components(
        spark.createDataFrame(edges, ["graph", "source", "target"]), 0
    )
    assert to_multiset(components_df) == to_multiset(
        ("g", node, node, depth) for depth, node in enumerate(nodes)
    )
    assert components.materialize.call_count < 45
