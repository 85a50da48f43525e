"""Exact top-k inner-product search using the three-phase uniform threshold algorithm.

The algorithm follows Cao and Wang (2004). Vector dimensions are split round-robin into slices, so a
score is the sum of one partial score per slice. A tile pairs a block of queries with a block of
candidates, which keeps task size independent of both input sizes. Each tile holds all slices of its
candidates, so it can look up a missing partial score without a shuffle.

1. Each tile reads the head (top entries) of each slice's score list. Partial scores may be
   negative, so it computes full scores for these entries. It emits the best ones, plus an upper
   bound on all remaining scores. The k-th best emitted score is a lower bound (the cutoff) for the
   true top k.
2. The cutoff is sent to tiles whose upper bound meets it; all other tiles are pruned. A score can
   only meet the cutoff if at least one slice meets its equal share of it, so only those entries are
   collected. Thresholds are relative to each list's maximum; otherwise a whole cluster of
   near-duplicates would pass in whichever slice contributes more to its score.
3. Exact scores are computed for the collected entries, and those that meet the cutoff are ranked.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    explode,
    floor,
    forall,
    lit,
    sequence,
    transform,
    when,
)

from duebook.llm.frames import shard_id
from duebook.plans.keyed import get_top_n_per_group
from duebook.plans.lineage import materialize, scratch_tables, spread
from duebook.plans.tasks import register_pickle_by_value

register_pickle_by_value(__name__)

BLOCK_VECTORS = 4096
_NUM_SLICES = 2
# Reading more entries per score list is cheap and tightens each tile's upper bound.
_HEAD_PER_RESULT = 16
# Approximate number of candidates per result across all tiles. Each tile emits at least one.
_CANDIDATES_PER_RESULT = 4
_QUERY_BATCH_SIZE = 256
_LONG_MAX = 2**63 - 1
# Defaults that accept every entry, for queries with fewer than k initial candidates.
_NO_CUTOFF = {"cutoff": -_LONG_MAX, "last_id": _LONG_MAX}
_ENTRY_COLUMNS = ("query_id", "vec_id", "score")

# Maps a query batch, candidate ids and their partial score lists to output columns.
SearchStep = Callable[[pa.Table, np.ndarray, np.ndarray], list[np.ndarray]]


def quantize(embedding: Column | str, scale: int = 256) -> Column:
    """Quantize each component x to floor(scale * x). Return null if any is null or not finite."""
    values = (col(embedding) if isinstance(embedding, str) else embedding).cast(
        "array<double>"
    )
    all_finite = forall(values, lambda x: coalesce(F.abs(x) < float("inf"), lit(False)))
    return when(all_finite, transform(values, lambda x: floor(x * scale)))


def _to_padded_matrices(*tables: pa.Table) -> Iterator[np.ndarray]:
    """Yield each table's vectors as a matrix, zero-padded to a common width."""
    lengths = [pc.list_value_length(table["vector"]).to_numpy() for table in tables]
    columns = np.arange(max(int(row_lengths.max()) for row_lengths in lengths))
    for table, row_lengths in zip(tables, lengths):
        matrix = np.zeros((len(row_lengths), len(columns)), np.int64)
        matrix[columns < row_lengths[:, None]] = pc.list_flatten(
            table["vector"]
        ).to_numpy()
        yield matrix


def _compute_partial_scores(
    queries: pa.Table, items: pa.Table
) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Yield query batches with their partial scores, indexed by slice, query and item.

    Scores are exact: floats are used when every sum fits in 53 bits, and Python integers otherwise.
    Self-matches score negative infinity.
    """
    left, right = _to_padded_matrices(queries, items)
    score_bound = np.abs(left.astype(float)).sum(1).max() * np.abs(
        right.astype(float)
    ).max(initial=0)
    left, right = (
        matrix.astype(float if score_bound < 2**52 else object)
        for matrix in (left, right)
    )
    slices = [
        (left[:, n::_NUM_SLICES].copy(), right[:, n::_NUM_SLICES].copy())
        for n in range(_NUM_SLICES)
    ]
    for start in range(0, len(queries), _QUERY_BATCH_SIZE):
        batch = queries.slice(start, _QUERY_BATCH_SIZE)
        lists = np.stack(
            [
                query_slice[start : start + len(batch)] @ item_slice.T
                for query_slice, item_slice in slices
            ]
        )
        self_matches = np.nonzero(
            batch["query_id"].to_numpy()[:, None] == items["vec_id"].to_numpy()
        )
        lists[:, self_matches[0], self_matches[1]] = -np.inf
        yield batch, lists


def _clip_to_long(scores: np.ndarray) -> np.ndarray:
    """Convert scores to longs, saturating on overflow."""
    in_range = np.abs(scores) < _LONG_MAX
    clipped = np.where(scores > 0, _LONG_MAX, -_LONG_MAX)
    clipped[in_range] = scores[in_range]
    return clipped


def _resolve_candidates(
    lists: np.ndarray, selected: np.ndarray, vec_ids: np.ndarray
) -> list[np.ndarray]:
    """Return the query row, id, full score and 0-based rank of entries selected in any slice."""
    rows, cols = np.nonzero(selected.any(axis=0) & (lists[0] > -np.inf))
    ids = vec_ids[cols]
    scores = _clip_to_long(lists[:, rows, cols].sum(axis=0))
    order = np.lexsort((ids, -scores, rows))
    return [
        rows,
        ids[order],
        scores[order],
        np.arange(len(rows)) - rows.searchsorted(rows),
    ]


def _select_head_candidates(
    depth: int, share: int, queries: pa.Table, vec_ids: np.ndarray, lists: np.ndarray
) -> list[np.ndarray]:
    """Return each query's top `share` head entries, with an upper bound on all other scores."""
    kth = max(len(vec_ids) - depth, 0)
    thresholds = np.partition(lists, kth, axis=2)[:, :, kth]
    rows, ids, scores, ranks = _resolve_candidates(
        lists, lists >= thresholds[:, :, None], vec_ids
    )
    # An entry outside all heads scores below the threshold in every slice.
    bounds = _clip_to_long((thresholds - 1).sum(axis=0))
    is_first_excluded = ranks == share
    np.maximum.at(bounds, rows[is_first_excluded], scores[is_first_excluded])
    columns = queries["query_id"].to_numpy()[rows], ids, scores, bounds[rows]
    return [column[ranks < share] for column in columns]


def _select_by_cutoff(
    k: int, queries: pa.Table, vec_ids: np.ndarray, lists: np.ndarray
) -> list[np.ndarray]:
    """Return each query's top k entries that exceed `cutoff`, or tie it with id <= `last_id`."""
    cutoffs, last_ids = (queries[name].to_numpy() for name in _NO_CUTOFF)
    max_scores = lists.max(axis=2)
    slack = np.where(cutoffs > -_LONG_MAX, max_scores.sum(axis=0) - cutoffs, np.inf)
    selected = _NUM_SLICES * (max_scores[:, :, None] - lists) <= slack[:, None]
    rows, ids, scores, ranks = _resolve_candidates(lists, selected, vec_ids)
    meets_cutoff = (scores > cutoffs[rows]) | (
        (scores == cutoffs[rows]) & (ids <= last_ids[rows])
    )
    columns = queries["query_id"].to_numpy()[rows], ids, scores
    return [column[meets_cutoff & (ranks < k)] for column in columns]


class _TiledSearch:
    """Runs the phases of a top-k search on (query block, candidate block) tiles."""

    def __init__(
        self, queries: DataFrame, items: DataFrame, k: int, block_vectors: int
    ) -> None:
        self.k = k
        self.query_blocks = queries.count() // block_vectors + 1
        self.item_blocks = items.count() // block_vectors + 1
        self.queries = queries.withColumn(
            "query_block", shard_id("query_id", self.query_blocks)
        )
        self.items = items.withColumn(
            "item_block", shard_id("vec_id", self.item_blocks)
        )

    @staticmethod
    def _every(num_blocks: int) -> Column:
        return explode(sequence(lit(0).cast("long"), lit(num_blocks - 1)))

    @staticmethod
    def _run(
        step: SearchStep, queries: DataFrame, items: DataFrame, *extra_columns: str
    ) -> DataFrame:
        names = [*_ENTRY_COLUMNS, *extra_columns]

        def run_tile(queries: pa.Table, items: pa.Table) -> pa.Table:
            batches = (
                _compute_partial_scores(queries, items)
                if len(queries) and len(items)
                else ()
            )
            results = (
                step(batch, items["vec_id"].to_numpy(), lists)
                for batch, lists in batches
            )
            return pa.table(
                list(np.hstack([np.zeros((len(names), 0), np.int64), *results])), names
            )

        keys = ("query_block", "item_block")
        queries, items = (spread(df, *keys).groupBy(*keys) for df in (queries, items))
        return queries.cogroup(items).applyInArrow(
            run_tile, ", ".join(f"{n} long" for n in names)
        )

    def heads(self) -> DataFrame:
        """Return each tile's initial candidates per query, with an upper `bound` on the rest."""
        share = min(self.k, _CANDIDATES_PER_RESULT * self.k // self.item_blocks + 1)
        return self._run(
            partial(_select_head_candidates, _HEAD_PER_RESULT * self.k, share),
            self.queries.withColumn("item_block", self._every(self.item_blocks)),
            self.items.withColumn("query_block", self._every(self.query_blocks)),
            "bound",
        )

    def unsettled(
        self, head_candidates: DataFrame, initial_top_k: DataFrame
    ) -> DataFrame:
        """Return each query's `cutoff` and `last_id` for every unpruned `item_block`."""
        cutoffs = initial_top_k.filter(col("position") == self.k).select(
            "query_id", col("score").alias("cutoff"), col("vec_id").alias("last_id")
        )
        item_block = shard_id("vec_id", self.item_blocks).alias("item_block")
        return (
            head_candidates.join(cutoffs, "query_id", "left")
            .fillna(_NO_CUTOFF)
            .filter(col("bound") >= col("cutoff"))
            .select("query_id", item_block, *_NO_CUTOFF)
            .distinct()
        )

    def above(self, unpruned_blocks: DataFrame) -> DataFrame:
        """Return the entries in `unpruned_blocks` that meet their query's cutoff."""
        query_block = shard_id("query_id", self.query_blocks).alias("query_block")
        return self._run(
            partial(_select_by_cutoff, self.k),
            self.queries.join(unpruned_blocks, "query_id"),
            self.items.join(
                unpruned_blocks.select(query_block, "item_block").distinct(),
                "item_block",
            ),
        )


def _top_k_per_query(entries: DataFrame, k: int) -> DataFrame:
    return get_top_n_per_group(
        entries.select(*_ENTRY_COLUMNS), ["query_id"], [desc("score"), "vec_id"], k
    )


def _deduplicate_vectors(df: DataFrame, id_column: str) -> DataFrame:
    non_null_df = df.select(
        col(id_column).cast("long"), col("vector").cast("array<long>")
    ).dropna()
    valid_df = non_null_df.filter(forall("vector", lambda x: x.isNotNull()))
    return valid_df.groupBy(id_column).agg(F.max("vector").alias("vector"))


def top_k(
    queries: DataFrame, items: DataFrame, k: int = 5, block_vectors: int = BLOCK_VECTORS
) -> DataFrame:
    """Return each query's top k inner products: `query_id`, 1-based `rank`, `vec_id` and `score`.

    `queries` has `query_id` and `items` has `vec_id`; both have an integer `vector` (see
    `quantize`). A query never matches the item with the same id, and ties go to the lower `vec_id`.
    A query with fewer than k candidates returns all of them.

    Rows with a null id, vector or component are dropped, and duplicate ids keep the greatest
    vector. Shorter vectors are zero-padded. Scores are exact if they fit in a long and saturate
    otherwise. Other columns are ignored, and the result is empty if either input is empty.
    """
    if k < 1:
        raise ValueError("A search asks for one result at least.")
    with scratch_tables(items.sparkSession) as persist:
        queries = persist(_deduplicate_vectors(queries, "query_id"))
        # Identical vectors need only their k lowest ids, plus one in case of a self-match.
        candidates = get_top_n_per_group(
            _deduplicate_vectors(items, "vec_id"), ["vector"], ["vec_id"], k + 1
        )
        search = _TiledSearch(
            queries, persist(candidates.drop("position")), k, block_vectors
        )

        head_candidates = persist(search.heads())
        initial_top_k = persist(_top_k_per_query(head_candidates, k))
        entries = search.above(
            persist(search.unsettled(head_candidates, initial_top_k))
        )
        final_top_k = _top_k_per_query(
            entries.union(initial_top_k.select(*_ENTRY_COLUMNS)).distinct(), k
        )
        return materialize(
            final_top_k.selectExpr("query_id", "position AS rank", "vec_id", "score")
        )
