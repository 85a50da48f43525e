"""Tests comparing threshold-based top-k search with brute-force scoring of all pairs."""

from __future__ import annotations

import random

import pytest

from duebook.llm.top_k import _TiledSearch, quantize, top_k
from tests.llm import brute_force
from tests.support import to_multiset


@pytest.fixture
def search(spark):
    def run_search(queries, items, k, **settings):
        dfs = (
            spark.createDataFrame(list(rows), f"{id_column} long, vector array<long>")
            for rows, id_column in ((queries, "query_id"), (items, "vec_id"))
        )
        with_extra_columns = (
            df.selectExpr("*", "1 AS score", "2 AS slice") for df in dfs
        )
        return to_multiset(top_k(*with_extra_columns, k, **settings))

    return run_search


@pytest.mark.parametrize(("spread", "block"), [(100, 4096), (1, 25), (2**29, 60)])
def test_matches_brute_force_with_ties_and_large_components(search, spread, block):
    rng = random.Random(spread)
    items = {
        n: [rng.randint(-spread, spread) for _ in range(7)] for n in range(-20, 140)
    }
    items |= dict.fromkeys(range(0, 140, 3), items[1]) | {
        5: [0] * 7,
        10: [],
        15: [-spread],
    }
    queries = {n: vector for n, vector in items.items() if n % 5 == 0}
    actual = search(queries.items(), items.items(), 3, block_vectors=block)
    assert actual == to_multiset(brute_force.top_k(queries, items, 3))


def test_finds_top_item_not_ranked_first_in_any_slice(search):
    items = {n: [1000 + n, -5000] if n % 2 else [-5000, 1000 + n] for n in range(200)}
    assert search([(-1, [1, 1])], (items | {200: [3, 4]}).items(), 1) == to_multiset(
        [(-1, 1, 200, 7)]
    )


def test_threshold_prunes_most_entries_for_skewed_near_duplicates(search, monkeypatch):
    def spy_above(tiled_search, thresholds):
        entries = original_above(tiled_search, thresholds)
        entry_counts.append(entries.count())
        return entries

    rng = random.Random(1)
    entry_counts = []
    original_above = _TiledSearch.above
    monkeypatch.setattr(_TiledSearch, "above", spy_above)
    items = {n: [x + rng.randint(-9, 9) for x in [90, 60] * 8] for n in range(2000)}
    queries = {n: items[n] for n in range(0, 2000, 200)}
    actual = search(queries.items(), items.items(), 5, block_vectors=500)
    assert actual == to_multiset(brute_force.top_k(queries, items, 5))
    assert entry_counts[0] < 0.2 * len(queries) * len(items)


def test_second_pass_rescans_few_tiles_and_completes_top_k(search, monkeypatch):
    def spy_above(tiled_search, thresholds):
        rescan_fractions.append(
            thresholds.count() / (len(queries) * tiled_search.item_blocks)
        )
        return original_above(tiled_search, thresholds)

    rng = random.Random(2)
    rescan_fractions = []
    original_above = _TiledSearch.above
    monkeypatch.setattr(_TiledSearch, "above", spy_above)
    items = {n: [rng.randint(-99, 99) for _ in range(16)] for n in range(6000)}
    queries = {n: items[n] for n in range(0, 6000, 150)}
    actual = search(queries.items(), items.items(), 5, block_vectors=250)
    assert actual == to_multiset(brute_force.top_k(queries, items, 5))
    assert 0 < rescan_fractions[0] < 0.1


def test_score_within_long_range_is_exact_when_partial_scores_overflow(search):
    queries = {0: [4, 4]}
    items = {1: [2**62, 5 - 2**62], 2: [2**60 + 1, 0], 3: [1, 1]}
    assert search(queries.items(), items.items(), 2) == to_multiset(
        brute_force.top_k(queries, items, 2)
    )


def test_handles_dirty_rows_and_fewer_than_k_candidates(search):
    items = [
        (1, [2]),
        (2, [3]),
        (2, [3]),
        (3, None),
        (4, [None]),
        (None, [9]),
        (5, [2**62]),
    ]
    expected = [(1, 1, 5, 2**63 - 1), (1, 2, 2, 6)]
    assert search([(1, [2]), (1, [2]), (3, None)], items, 5) == to_multiset(expected)


def test_empty_tables(search):
    assert not search([], [(1, [1])], 5)
    assert not search([(1, [1])], [], 5)


def test_quantize_floors_values_and_returns_null_for_non_finite_vectors(spark):
    vectors = [
        [0.5, -0.001],
        [],
        None,
        [1.0, None],
        [float("nan")],
        [float("-inf")],
        [3e38],
    ]
    df = spark.createDataFrame(
        [(vector,) for vector in vectors], "embedding array<float>"
    )
    actual = [row[0] for row in df.select(quantize("embedding")).collect()]
    assert actual == [[128, -1], [], None, None, None, None, [2**63 - 1]]
