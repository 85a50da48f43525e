"""Pack documents into token-budget batches, using length buckets that minimize padding.

Documents longer than the context length are split into chunks rather than truncated. The histogram
of chunk lengths has at most one row per length, and dynamic programming over it finds the optimal
bucket boundaries.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    array_size,
    col,
    collect_list,
    concat,
    explode,
    get,
    greatest,
    inline_outer,
    least,
    lit,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from duebook.llm.frames import long_array, with_row_number, floor_div
from duebook.llm.tokens import Tokenizer
from duebook.plans.lineage import materialize, scratch_tables


@dataclass(frozen=True)
class BatchShape:
    """Size limits: `max_length` tokens per chunk and `token_budget` per batch, including padding."""

    max_length: int = 4096
    buckets: int = 16
    token_budget: int = 65_536

    def __post_init__(self) -> None:
        if self.buckets < 1 or not 0 < self.max_length <= self.token_budget:
            raise ValueError(
                "Packing needs a bucket, and a budget that holds the longest piece."
            )


def find_optimal_boundaries(histogram: Mapping[int, int], n_buckets: int) -> list[int]:
    """Return the padded lengths of up to `n_buckets` buckets that minimize total padding."""
    lengths = sorted(histogram)
    prefix_counts = np.cumsum([0, *(histogram[length] for length in lengths)])
    n_buckets = min(n_buckets, len(lengths))
    # cost[b, n]: minimum padded size of the n shortest lengths in b buckets.
    # start[b, n]: index at which the last of those buckets starts.
    cost = np.full((n_buckets + 1, len(lengths) + 1), 2**62)
    start = np.zeros_like(cost)
    cost[0, 0] = 0
    for end, length in enumerate(lengths, 1):
        candidate_costs = cost[:-1, :end] + length * (
            prefix_counts[end] - prefix_counts[:end]
        )
        cost[1:, end], start[1:, end] = candidate_costs.min(
            axis=1
        ), candidate_costs.argmin(axis=1)

    boundaries, end = [], len(lengths)
    for bucket in range(n_buckets, 0, -1):
        boundaries.append(lengths[end - 1])
        end = start[bucket, end]
    return boundaries[::-1]


def _split_into_chunks(docs_with_counts: DataFrame, max_length: int) -> DataFrame:
    total_tokens = col("n_tokens")
    start = col("piece") * max_length
    last_chunk_index = floor_div(greatest(total_tokens - 1, lit(0)), max_length)
    chunks = docs_with_counts.withColumn(
        "piece", explode(sequence(lit(0).cast("long"), last_chunk_index))
    )
    return chunks.withColumns(
        {"token_start": start, "n_tokens": least(total_tokens - start, lit(max_length))}
    )


def _assign_batches(chunks: DataFrame, shape: BatchShape, seed: int) -> DataFrame:
    """Add `bucket`, `padded_length`, `batch_id` and `slot`, which are null for empty chunks."""
    with scratch_tables(chunks.sparkSession) as materializer:
        chunks, length = materializer(chunks), col("n_tokens")
        non_empty_chunks = chunks.filter(length > 0)
        histogram = dict(non_empty_chunks.groupBy(length).count().collect())
        boundaries = find_optimal_boundaries(histogram, shape.buckets)
        bucket_sizes = [
            sum(
                count
                for chunk_length, count in histogram.items()
                if low < chunk_length <= high
            )
            for low, high in pairwise([0, *boundaries])
        ]
        batch_sizes = [shape.token_budget // boundary for boundary in boundaries]
        batch_counts = [
            -(-bucket_size // batch_size)
            for bucket_size, batch_size in zip(bucket_sizes, batch_sizes)
        ]

        def lookup_by_bucket(values: list[int] | np.ndarray) -> Column:
            return get(long_array(values), col("bucket"))

        bucket = size(
            F.filter(long_array(boundaries), lambda boundary: boundary < length)
        )
        shuffle_key = xxhash64(lit(seed), "doc_id", "piece")
        sort_keys = ["bucket", shuffle_key, *chunks.columns]
        numbered_chunks, _ = with_row_number(
            non_empty_chunks.withColumn("bucket", bucket),
            sort_keys,
            "place",
            materializer,
        )
        index_in_bucket = col("place") - lookup_by_bucket(np.cumsum([0, *bucket_sizes]))
        packed_chunks = numbered_chunks.withColumns(
            {
                "padded_length": lookup_by_bucket(boundaries),
                "batch_id": lookup_by_bucket(np.cumsum([0, *batch_counts]))
                + floor_div(index_in_bucket, lookup_by_bucket(batch_sizes)),
                "slot": (index_in_bucket % lookup_by_bucket(batch_sizes)).cast("int"),
            }
        ).drop("place")
        return materialize(
            packed_chunks.unionByName(
                chunks.filter(length == 0), allowMissingColumns=True
            )
        )


def plan_batches(
    docs: DataFrame, n_tokens: Column, shape: BatchShape = BatchShape(), seed: int = 0
) -> DataFrame:
    """Assign each chunk of each row to a batch and slot, given a token count column.

    Returns `doc_id`, `piece` (the chunk index), `token_start`, `n_tokens`, `bucket`,
    `padded_length`, `batch_id` and `slot`; all indices are zero-based. Within a bucket, chunks are
    shuffled by `seed`, and every batch except the last is full. Chunks are numbered with a
    distributed sort, so it is safe for one bucket to hold most of the corpus.

    Every row is packed, even if its id is null or duplicated. A row with a zero or null token count
    gets one empty chunk whose bucket, padded length, batch and slot are null.
    """
    docs_with_counts = docs.select(
        "doc_id", greatest(n_tokens.cast("long"), lit(0)).alias("n_tokens")
    )
    chunks = _split_into_chunks(docs_with_counts, shape.max_length).select(
        "doc_id", "piece", "token_start", "n_tokens"
    )
    return _assign_batches(chunks, shape, seed)


def pack_chunks(
    docs: DataFrame,
    tokenizer: Tokenizer,
    shape: BatchShape = BatchShape(),
    seed: int = 0,
) -> DataFrame:
    """Return the rows of `plan_batches`, each with the `input_ids` of its chunk of `text`.

    The plan is built from token counts alone and then joined to the texts, which are tokenized a
    second time. This avoids sorting or materializing token ids, which use far more memory than text.
    """
    join_key = struct("doc_id", xxhash64("text").alias("text_hash")).alias("key")
    docs_with_counts = docs.select(
        join_key, "doc_id", tokenizer.count().alias("n_tokens")
    )
    plan = _assign_batches(
        _split_into_chunks(docs_with_counts, shape.max_length), shape, seed
    )
    assignment_cols = [
        "piece",
        "token_start",
        "n_tokens",
        "bucket",
        "padded_length",
        "batch_id",
        "slot",
    ]
    # Duplicate rows share a join key, so number them to give each its own assignment per chunk.
    duplicate_number = row_number().over(
        Window.partitionBy("key", "piece").orderBy("batch_id", "slot")
    )
    assignments = (
        plan.withColumn("repeat", duplicate_number)
        .groupBy("key", "repeat")
        .agg(collect_list(struct(*assignment_cols)).alias("places"))
    )

    def with_input_ids(assignment: Column) -> Column:
        start, length = (
            assignment[name].cast("int") for name in ("token_start", "n_tokens")
        )
        return assignment.withField("input_ids", F.slice("ids", start + 1, length))

    texts = docs.select(join_key, "text").repartition("key").dropDuplicates(["key"])
    tokenized_docs = texts.join(assignments, "key").withColumn("ids", tokenizer.ids())
    docs_with_chunks = tokenized_docs.select(
        "key.doc_id", transform("places", with_input_ids).alias("pieces")
    )
    return docs_with_chunks.select("doc_id", inline_outer("pieces"))


def build_padded_batches(
    docs: DataFrame,
    token_ids: Column,
    pad_id: int,
    shape: BatchShape = BatchShape(),
    seed: int = 0,
) -> DataFrame:
    """Build the batches described by `plan_batches`, given a column of each row's token ids.

    Returns `batch_id`, `padded_length`, and arrays ordered by slot: `doc_ids`, `token_starts`,
    `lengths` and `input_ids`, which holds the chunks right-padded with `pad_id`.
    """
    tokenized_docs = docs.select("doc_id", token_ids.alias("ids"))
    docs_with_counts = tokenized_docs.withColumn(
        "n_tokens", greatest(array_size("ids"), lit(0)).cast("long")
    )
    chunk_token_ids = F.slice(
        "ids", col("token_start").cast("int") + 1, col("n_tokens").cast("int")
    )
    chunks = _split_into_chunks(docs_with_counts, shape.max_length).select(
        "doc_id", "piece", "token_start", "n_tokens", chunk_token_ids.alias("ids")
    )
    padding = array_repeat(
        lit(pad_id), (col("padded_length") - col("n_tokens")).cast("int")
    )
    padded_row = struct(
        "slot", "doc_id", "token_start", "n_tokens", concat("ids", padding).alias("ids")
    )
    return (
        _assign_batches(chunks, shape, seed)
        .filter(col("batch_id").isNotNull())
        .groupBy("batch_id", "padded_length")
        .agg(sort_array(collect_list(padded_row)).alias("rows"))
        .select(
            "batch_id",
            "padded_length",
            col("rows.doc_id").alias("doc_ids"),
            col("rows.token_start").alias("token_starts"),
            col("rows.n_tokens").alias("lengths"),
            col("rows.ids").alias("input_ids"),
        )
    )
