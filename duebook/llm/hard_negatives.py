"""Exact hard-negative mining for contrastive training, with bounds from a spanning tree of anchors.

A hard negative has a different label from its anchor and scores slightly lower than a positive.
Positives and negatives are both top-k queries within a score window, which `anchor_tree` runs per
tile: one block of anchors against one block of candidates. Task size is independent of the size of
either side, even when labels or vectors are heavily skewed.

Candidate blocks are searched in rounds of increasing size. Once a window has k results, its lower
bound is raised for the next round, so more candidates are pruned and tiles emit only rows that
could still reach the top k.
"""

from __future__ import annotations

from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    floor,
    forall,
    greatest,
    least,
    lit,
    sequence,
    struct,
)

from duebook.llm.anchor_tree import (
    HIGHEST_SCORE,
    LOWEST_SCORE,
    top_k_in_windows,
    spanning_tree,
)
from duebook.llm.frames import with_row_number, floor_div, shard_id
from duebook.plans.keyed import get_top_n_per_group
from duebook.plans.lineage import Materializer, materialize, scratch_tables, spread

ANCHORS_PER_BLOCK = 4096
CANDIDATES_PER_BLOCK = 4096
_ROUND_GROWTH_FACTOR = 16
_MATCH_SCHEMA = "anchor_id long, window_id long, vec_id long, score long"


def _explode_range(start: int, stop: int) -> Column:
    return explode(sequence(lit(start).cast("long"), lit(stop - 1)))


class _WindowSearch:
    """Top-k search with one spanning tree per anchor block and candidates hash-bucketed by id."""

    def __init__(
        self,
        rows: DataFrame,
        block_anchors: int,
        block_candidates: int,
        keep: Materializer,
    ) -> None:
        anchors = rows.filter("is_anchor").selectExpr(
            "vec_id AS anchor_id", "label", "vector"
        )
        # Sort by label: anchors with the same label tend to be close, which keeps tree edges short.
        anchors, num_anchors = with_row_number(
            anchors, ["label", "anchor_id"], "anchor_block", keep
        )
        blocks = anchors.withColumn(
            "anchor_block", floor_div(col("anchor_block"), block_anchors)
        )
        schema = f"{blocks.schema.toDDL()}, step long, parent long, edge double"
        by_block = spread(blocks, "anchor_block").groupBy("anchor_block")
        self.trees = keep(by_block.applyInArrow(spanning_tree, schema))
        self.anchor_blocks = max(num_anchors - 1, 0) // block_anchors + 1
        self.candidate_blocks = rows.count() // block_candidates + 1
        self.candidates = rows.drop("is_anchor").withColumn(
            "candidate_block", shard_id("vec_id", self.candidate_blocks)
        )
        self.keep = keep

    def _waves(self) -> list[tuple[int, int]]:
        stops = [self.candidate_blocks]
        while stops[0] > 1:
            stops.insert(0, -(-stops[0] // _ROUND_GROWTH_FACTOR))
        return list(pairwise([0, *stops]))

    def _search(
        self, windows: DataFrame, same_label: bool, k: int, start: int, stop: int
    ) -> DataFrame:
        def search_tile(tree: pa.Table, candidates: pa.Table) -> pa.Table:
            if not len(tree) or not len(candidates):
                return pa.table({})
            return top_k_in_windows(tree, candidates, same_label, k)

        windows_by_anchor = windows.groupBy("anchor_id").agg(
            collect_list(struct("window_id", "low", "high")).alias("windows")
        )
        trees = self.trees.join(windows_by_anchor, "anchor_id", "left")
        candidates = self.candidates.filter(
            col("candidate_block").between(start, stop - 1)
        )
        sides = (
            trees.withColumn("candidate_block", _explode_range(start, stop)),
            candidates.withColumn(
                "anchor_block", _explode_range(0, self.anchor_blocks)
            ),
        )
        tile_keys = ("anchor_block", "candidate_block")
        left, right = (spread(side, *tile_keys).groupBy(*tile_keys) for side in sides)
        return left.cogroup(right).applyInArrow(search_tile, _MATCH_SCHEMA)

    def best(self, windows: DataFrame, same_label: bool, k: int) -> DataFrame:
        """Return the top `k` rows per score window, with their rank in `position`.

        `windows` has the columns `anchor_id`, `window_id`, `low` and `high`.
        """
        window_keys = ["anchor_id", "window_id"]
        top_k = None
        for start, stop in self._waves():
            if top_k is None:
                matches = self._search(windows, same_label, k, start, stop)
            else:
                lower_bounds = top_k.filter(col("position") == k).select(
                    *window_keys, "score"
                )
                narrowed_windows = windows.join(
                    lower_bounds, window_keys, "left"
                ).withColumn("low", greatest("low", "score"))
                matches = self._search(narrowed_windows, same_label, k, start, stop)
                matches = matches.unionByName(top_k.drop("position"))
            top_k = self.keep(
                get_top_n_per_group(matches, window_keys, [desc("score"), "vec_id"], k)
            )
        return top_k


def _select_valid_rows(rows: DataFrame, is_anchor: Column) -> DataFrame:
    typed_df = rows.select(
        col("vec_id").cast("long"),
        col("label").cast("long"),
        col("vector").cast("array<long>"),
        coalesce(is_anchor, lit(False)).alias("is_anchor"),
    )
    non_null_df = typed_df.dropna().filter(forall("vector", lambda x: x.isNotNull()))
    deduplicated_df = non_null_df.groupBy("vec_id").agg(
        F.max(struct("label", "vector")).alias("row"),
        bool_or("is_anchor").alias("is_anchor"),
    )
    return deduplicated_df.select("vec_id", "row.*", "is_anchor")


def mine_hard_negatives(
    rows: DataFrame,
    is_anchor: Column,
    num_positives: int = 5,
    num_negatives: int = 10,
    percent_window: tuple[int, int] = (30, 90),
    block_anchors: int = ANCHORS_PER_BLOCK,
    block_candidates: int = CANDIDATES_PER_BLOCK,
) -> DataFrame:
    """Return training triplets: `anchor_id`, `positive_id`, `rank`, `negative_id` and both scores.

    `rows` has `vec_id`, an integer `label` and an integer `vector` (see `top_k.quantize`), and
    `is_anchor` is a predicate on it. The score is the inner product with the anchor. Rows are
    ranked by descending score, with ties broken by lowest id. An anchor's positives are the top
    `num_positives` other rows with the same label. Each positive is paired with the top
    `num_negatives` rows with a different label whose score is within `percent_window` (inclusive)
    of its own, ranked from 1. A positive with no such rows, including any with a negative score,
    produces no triplets.

    Rows with a null id, label, vector or vector element are dropped, and other columns are ignored.
    Duplicate ids are resolved by keeping the maximum (label, vector). Shorter vectors are
    zero-padded, and scores that overflow a long saturate. Empty input produces no triplets.
    """
    with scratch_tables(rows.sparkSession) as materializer:
        valid_df = materializer(_select_valid_rows(rows, is_anchor))
        search = _WindowSearch(valid_df, block_anchors, block_candidates, materializer)

        unbounded_windows = search.trees.select("anchor_id").withColumns(
            {"window_id": lit(0), "low": lit(LOWEST_SCORE), "high": lit(HIGHEST_SCORE)}
        )
        positive_candidates = search.best(
            unbounded_windows, True, num_positives + 1
        ).filter("vec_id != anchor_id")
        positives = get_top_n_per_group(
            positive_candidates, ["anchor_id"], [desc("score"), "vec_id"], num_positives
        )
        low, high = (
            col("score").cast("decimal(19)") * percent / 100
            for percent in percent_window
        )
        windows = materializer(
            positives.select(
                "anchor_id",
                col("vec_id").alias("window_id"),
                col("score").alias("positive_score"),
                greatest(ceil(low), lit(LOWEST_SCORE)).try_cast("long").alias("low"),
                least(floor(high), lit(HIGHEST_SCORE)).try_cast("long").alias("high"),
            ).filter("low <= high")
        )

        triplets = search.best(windows, False, num_negatives).join(
            windows, ["anchor_id", "window_id"]
        )
        return materialize(
            triplets.select(
                "anchor_id",
                col("window_id").alias("positive_id"),
                col("position").alias("rank"),
                col("vec_id").alias("negative_id"),
                "positive_score",
                col("score").alias("negative_score"),
            )
        )
