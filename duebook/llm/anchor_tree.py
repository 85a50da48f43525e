"""Find the candidates that score within each anchor's windows, pruning with a tree of anchors.

If a child anchor lies at distance d from its parent, its inner product with a candidate c differs
from the parent's by at most d * |c|. Bounds on the parent's scores therefore give bounds on the
child's, and only the candidates whose bounds overlap one of the child's windows are rescored.

Everything here runs inside a task, on one block of anchors and one block of candidates.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from duebook.plans.tasks import register_pickle_by_value

register_pickle_by_value(__name__)

LOWEST_SCORE = -(2**63 - 1)
HIGHEST_SCORE = 2**63 - 1
_ROOT = -1
# Edge lengths are padded by this fraction of their endpoints' norms to absorb all rounding error.
_ROUNDING_TOLERANCE = 1e-9
# At or above this mean run length, multiplying contiguous slices is faster than gathering rows.
_LONG_RUN_THRESHOLD = 64


def _max_vector_length(*tables: pa.Table) -> int:
    return max(
        pc.max(pc.list_value_length(table["vector"])).as_py() for table in tables
    )


def _to_matrix(table: pa.Table, width: int) -> np.ndarray:
    lengths = pc.list_value_length(table["vector"]).to_numpy()
    matrix = np.zeros((len(table), width), np.int64)
    matrix[np.arange(width) < lengths[:, None]] = pc.list_flatten(
        table["vector"]
    ).to_numpy()
    return matrix


def _minimum_spanning_tree(points: np.ndarray) -> tuple[list[int], np.ndarray]:
    """Run Prim's algorithm and return the points' insertion order and the parent of each point."""
    squared_norms = (points**2).sum(1)
    parents = np.full(len(points), _ROOT)
    min_distances = np.full(len(points), np.inf)
    unvisited = np.ones(len(points), bool)
    insertion_order = [0]
    while len(insertion_order) < len(points):
        current = insertion_order[-1]
        unvisited[current], min_distances[current] = False, np.inf
        distances = (
            squared_norms + squared_norms[current] - 2 * (points @ points[current])
        )
        is_closer = unvisited & (distances < min_distances)
        parents[is_closer], min_distances[is_closer] = current, distances[is_closer]
        insertion_order.append(int(min_distances.argmin()))
    return insertion_order, parents


def _order_largest_subtree_last(
    insertion_order: list[int], parents: np.ndarray
) -> list[int]:
    """Return a depth-first order in which only O(log n) parents have pending children at a time."""
    sizes = [1] * len(insertion_order)
    children = [[] for _ in insertion_order]
    for node in reversed(insertion_order[1:]):
        sizes[parents[node]] += sizes[node]
        children[parents[node]].append(node)
    order, stack = [], insertion_order[:1]
    while stack:
        order.append(stack.pop())
        stack += sorted(children[order[-1]], key=sizes.__getitem__, reverse=True)
    return order


def spanning_tree(anchors: pa.Table) -> pa.Table:
    """Add each anchor's traversal `step`, the step of its `parent`, and the `edge` length to it."""
    anchors = anchors.sort_by("anchor_id")
    points = _to_matrix(anchors, _max_vector_length(anchors)).astype(float)
    insertion_order, parents = _minimum_spanning_tree(points)
    steps = np.argsort(_order_largest_subtree_last(insertion_order, parents))
    norms = np.linalg.norm(points, axis=1)
    edge_lengths = np.linalg.norm(
        points - points[parents], axis=1
    ) + _ROUNDING_TOLERANCE * (norms + norms[parents])
    return (
        anchors.append_column("step", pa.array(steps))
        .append_column(
            "parent", pa.array(np.where(parents == _ROOT, _ROOT, steps[parents]))
        )
        .append_column("edge", pa.array(edge_lengths))
    )


def _inner_products(
    matrix: np.ndarray, rows: np.ndarray, vector: np.ndarray
) -> np.ndarray:
    """Compute a vector's inner products with only the given rows, which must be ascending."""
    run_breaks = np.flatnonzero(rows[1:] - rows[:-1] > 1) + 1
    if len(rows) < (len(run_breaks) + 1) * _LONG_RUN_THRESHOLD:
        return matrix.take(rows, axis=0) @ vector
    runs = pairwise([0, *run_breaks.tolist(), len(rows)])
    return np.concatenate(
        [matrix[rows[start] : rows[stop - 1] + 1] @ vector for start, stop in runs]
    )


def rescore_candidates(
    tree: pa.Table, candidates: pa.Table, same_label: bool
) -> Iterator[tuple[dict, np.ndarray, np.ndarray]]:
    """Yield each anchor with the ids and exact scores of candidates its bounds cannot prune."""
    tree, width = tree.sort_by("step"), _max_vector_length(tree, candidates)
    # Sort by label so that an anchor's eligible candidates form one or two contiguous runs.
    candidates = candidates.sort_by("label")
    ids = candidates["vec_id"].to_numpy()
    labels = candidates["label"].to_numpy()
    int_matrix = _to_matrix(candidates, width)
    float_matrix = int_matrix.astype(float)
    norms = np.linalg.norm(float_matrix, axis=1)
    max_norm = norms.max()

    def compute_exact_scores(vector: np.ndarray, rows: np.ndarray) -> np.ndarray:
        if np.linalg.norm(vector) * max_norm < 2**52:
            return _inner_products(float_matrix, rows, vector.astype(float)).astype(
                np.int64
            )
        scores = int_matrix[rows].astype(object) @ vector.astype(object)
        return np.clip(scores, LOWEST_SCORE, HIGHEST_SCORE).astype(np.int64)

    pending_children = Counter(tree["parent"].to_pylist())
    bounds = {}
    for anchor, vector in zip(
        tree.drop_columns("vector").to_pylist(), _to_matrix(tree, width)
    ):
        parent = anchor["parent"]
        eligible = (labels == anchor["label"]) == same_label
        if parent == _ROOT:
            low, high, rows = (
                np.empty(len(ids)),
                np.empty(len(ids)),
                np.arange(len(ids)),
            )
        else:
            pending_children[parent] -= 1
            low, high = (
                bounds[parent] if pending_children[parent] else bounds.pop(parent)
            )
            margin = anchor["edge"] * norms
            low = low - margin
            high = high + margin
            overlaps = np.zeros(len(ids), bool)
            for window in anchor["windows"] or ():
                overlaps |= (high >= float(window["low"])) & (
                    low <= float(window["high"])
                )
            rows = np.flatnonzero(overlaps & eligible)
        low[rows] = high[rows] = scores = compute_exact_scores(vector, rows)
        if pending_children[anchor["step"]]:
            bounds[anchor["step"]] = low, high
        yield anchor, ids[rows[eligible[rows]]], scores[eligible[rows]]


def top_k_in_windows(
    tree: pa.Table, candidates: pa.Table, same_label: bool, k: int
) -> pa.Table:
    """Return the top `k` scores per anchor and window, unsorted. Ties go to the lower id."""
    keys = []
    sizes = []
    matches = [np.zeros((2, 0), np.int64)]
    for anchor, ids, scores in rescore_candidates(tree, candidates, same_label):
        for window in anchor["windows"] or ():
            selected = np.flatnonzero(
                (scores >= window["low"]) & (scores <= window["high"])
            )
            if len(selected) > k:
                window_scores = scores[selected]
                selected = selected[
                    window_scores >= np.partition(window_scores, -k)[-k]
                ]
            if len(selected) > k:
                selected = selected[np.lexsort((ids[selected], -scores[selected]))[:k]]
            keys.append((anchor["anchor_id"], window["window_id"]))
            sizes.append(len(selected))
            matches.append((ids[selected], scores[selected]))
    columns = *np.array(keys, np.int64).reshape(-1, 2).T.repeat(
        sizes, axis=1
    ), *np.hstack(matches)
    return pa.table(columns, names=["anchor_id", "window_id", "vec_id", "score"])
