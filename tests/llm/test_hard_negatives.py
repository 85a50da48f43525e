"""Tests for hard-negative mining against brute-force pairwise scoring."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from duebook.llm.anchor_tree import rescore_candidates, spanning_tree
from duebook.llm.hard_negatives import mine_hard_negatives
from tests.support import to_multiset


def mine_pairs_brute_force(rows, max_positives=5, max_negatives=10):
    for anchor_id, label, vector in (row for row in rows if row[0] % 5 == 0):
        scored = [
            (sum(map(int.__mul__, vector, v)), n, candidate_label == label)
            for n, candidate_label, v in rows
        ]
        scored.sort(key=lambda entry: (-entry[0], entry[1]))
        positives = [
            (score, n)
            for score, n, same_label in scored
            if same_label and n != anchor_id
        ]
        for pos_score, positive_id in positives[:max_positives]:
            negatives = [
                (s, n)
                for s, n, same_label in scored
                if not same_label and 30 * pos_score <= 100 * s <= 90 * pos_score
            ]
            for rank, (score, n) in enumerate(negatives[:max_negatives], 1):
                yield anchor_id, positive_id, rank, n, pos_score, score


def generate_clustered_vectors(rng, count, spread, noise):
    centroids = [[rng.randint(-spread, spread) for _ in range(6)] for _ in range(7)]
    return [
        (
            n,
            rng.randrange(3),
            [x + rng.randint(-noise, noise) for x in centroids[n % 7]],
        )
        for n in range(-10, count - 10)
    ]


@pytest.fixture
def mine(spark):
    def run(rows, **kwargs):
        df = spark.createDataFrame(rows, "vec_id long, label int, vector array<long>")
        extended_df = df.selectExpr(
            "*", "1 AS score", "2 AS is_anchor", "3 AS anchor_id"
        )
        return to_multiset(
            mine_hard_negatives(extended_df, col("vec_id") % 5 == 0, **kwargs)
        )

    return run


@pytest.mark.parametrize(
    ("spread", "noise", "anchors", "candidates"),
    [(100, 3, 4096, 4096), (1, 1, 7, 9), (2**29, 2**20, 20, 60)],
)
def test_matches_brute_force_with_ties_and_large_values(
    mine, spread, noise, anchors, candidates
):
    rows = generate_clustered_vectors(random.Random(spread), 150, spread, noise)
    rows += [(n, n % 2, rows[0][2]) for n in range(200, 270)]
    rows += [(300, 0, [0] * 6), (305, 1, []), (310, 9, [1] * 6), (315, 2, [-spread])]
    actual = mine(rows, block_anchors=anchors, block_candidates=candidates)
    assert actual == to_multiset(mine_pairs_brute_force(rows)) and len(actual) > 500


def test_matches_brute_force_when_bounds_prune_few_candidates(mine):
    rng = random.Random(2)
    rows = [(n, n % 3, [rng.randint(-9, 9) for _ in range(24)]) for n in range(600)]
    assert mine(rows) == to_multiset(mine_pairs_brute_force(rows))


def test_score_window_bounds_are_inclusive(mine):
    negatives = [(n, 1, [score]) for n, score in zip((2, 3, 4, 6), (29, 30, 90, 91))]
    actual = mine([(0, 0, [1]), (1, 0, [100]), (7, 0, [-50]), *negatives])
    assert actual == to_multiset([(0, 1, 1, 4, 100, 90), (0, 1, 2, 3, 100, 30)])


def test_ignores_invalid_rows_and_deduplicates_ids(mine):
    rows = [(0, 0, [2, 2]), (1, 0, [2, 2]), (2, 1, [1, 1])]
    invalid_rows = [
        (None, 1, [1, 1]),
        (3, None, [1, 1]),
        (4, 1, None),
        (5, 1, [1, None]),
        (2, 0, [9, 9]),
    ]
    assert mine(rows * 2 + invalid_rows) == to_multiset([(0, 1, 1, 2, 8, 4)])


def test_scores_saturate_on_long_overflow(mine):
    actual = mine([(0, 0, [2**40]), (1, 0, [2**40]), (2, 1, [2**22])])
    assert actual == to_multiset([(0, 1, 1, 2, 2**63 - 1, 2**62)])


def test_empty_table_returns_no_triplets(mine):
    assert not mine([])


def to_arrow_table(rows, id_column):
    return pa.table(list(map(list, zip(*rows))), names=[id_column, "label", "vector"])


def test_spanning_tree_is_minimal_and_topologically_ordered():
    points = [(n, 0, [x]) for n, x in enumerate([50, 0, 70, 51, 10, 100])]
    tree = (
        spanning_tree(to_arrow_table(points, "anchor_id")).sort_by("step").to_pylist()
    )
    assert all(0 <= anchor["parent"] < anchor["step"] for anchor in tree[1:])
    assert sum(anchor["edge"] for anchor in tree[1:]) == pytest.approx(100)


def test_bounds_prune_most_candidates_for_close_anchors_with_full_recall():
    rows = generate_clustered_vectors(random.Random(1), 1000, spread=1000, noise=2)
    tree = spanning_tree(to_arrow_table(rows[::5], "anchor_id"))
    window = {"window_id": 0, "low": 300_000, "high": 700_000}
    tree = tree.append_column("windows", pa.array([[window]] * len(tree)))
    vectors = {n: vector for n, _, vector in rows}
    n_scored = 0
    n_expected = 0
    for anchor, ids, _ in rescore_candidates(
        tree, to_arrow_table(rows, "vec_id"), same_label=False
    ):
        scores = np.array(list(vectors.values())) @ vectors[anchor["anchor_id"]]
        expected_ids = {
            n
            for (n, label, _), score in zip(rows, scores)
            if label != anchor["label"] and window["low"] <= score <= window["high"]
        }
        assert expected_ids <= set(ids)
        n_scored = n_scored + len(ids)
        n_expected = n_expected + len(expected_ids)
    assert 0 < n_expected <= n_scored < 0.4 * len(tree) * len(rows)
