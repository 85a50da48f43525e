"""SimHash fingerprints (Charikar, 2002) and exact neighbour search within a Hamming radius.

The 64 bits are split into blocks. Fingerprints within radius r differ in at most r blocks, so one
hash table per combination of matching blocks finds every pair (Manku, Jain and Das Sarma, 2007).
Keying a table by its blocks is equivalent to permuting them to the front and matching that prefix.

Larger inputs use more tables with longer keys, and buckets are compared in bounded-size tiles.
Texts generated from one template cause bucket skew. A skewed bucket is split recursively by
applying the same scheme to the bits that still vary within it, as long as that saves comparisons.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations, pairwise
from math import comb

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bit_and,
    bit_count,
    bit_or,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    greatest,
    least,
    lit,
    posexplode,
    sequence,
    struct,
    transform,
)

from duebook.llm.frames import ceil_div, long_array, shard_id
from duebook.llm.words import (
    Terms,
    count_distinct_terms,
    map_texts,
    ngrams,
    split_words,
)
from duebook.plans.joins import join_aggregated
from duebook.plans.keyed import union_all
from duebook.plans.lineage import Materializer, materialize, scratch_tables, spread
from duebook.plans.tasks import register_pickle_by_value

register_pickle_by_value(__name__)

FINGERPRINT_BITS = 64
# Texts at 80% Jaccard similarity of five-word shingles differ by 3 to 4 bits, plus or minus 2.
MAX_HAMMING_DISTANCE = 7
# Each hash bucket is sharded into cells of about this many fingerprints.
FINGERPRINTS_PER_CELL = 16_384
# A bucket with more cells than this is considered skewed and is split into subtables.
_CELLS_PER_BUCKET = 16
_BUCKET_KEY = ["table", "passed", "key"]
# Estimated cost of shuffling one table entry, measured in comparisons.
_ENTRY_COST_IN_COMPARISONS = 4000
_COMPARISON_BATCH_SIZE = 1 << 16

_PairBatches = Iterator[tuple[np.ndarray, np.ndarray]]

# A word's weight is its length, capped at this value. Short words are common to all texts.
_FULL_VOTE = 6


def _compute_fingerprints(texts: pa.Array) -> pa.Array:
    words = split_words(texts)
    lengths = (
        pc.utf8_length(words.spellings)
        .to_numpy()
        .clip(max=_FULL_VOTE)
        .astype(np.uint64)
    )
    # Pack the weight into the low bits so that it survives deduplication, then rehash.
    packed = words.hashed(pc.utf8_lower).hashes << 3 | lengths[words.codes]
    terms, _ = count_distinct_terms(Terms(packed, words.rows), len(texts))
    weights = (terms.hashes & 7).astype(float)
    hashes = ngrams(terms, 1).hashes
    signs = 2.0 * (np.arange(256)[:, None] >> np.arange(8) & 1) - 1
    bit_sums = np.zeros((len(texts), FINGERPRINT_BITS // 8, 8))
    for byte_index, values in enumerate(
        hashes.astype("<u8").view(np.uint8).reshape(-1, 8).T
    ):
        histogram = np.bincount(256 * terms.rows + values, weights, 256 * len(texts))
        bit_sums[:, byte_index] = histogram.reshape(len(texts), 256) @ signs
    return pa.array(np.packbits(bit_sums > 0, bitorder="little").view("<i8"))


def simhash(text: Column | str = "text") -> Column:
    """Return the 64-bit fingerprint of each full text as a long, or 0 for a null or blank text.

    Each distinct lower-cased word adds its weight to the bits set in its hash and subtracts it from
    the others. Word length is used as a proxy for rarity, so no corpus statistics are needed.
    Changing one word changes only that word's contribution, which keeps near-duplicates within a
    small radius. Word order is ignored.
    """
    return map_texts(_compute_fingerprints, text, "long")


def hamming_distance(left: Column, right: Column) -> Column:
    """Return the number of bits in which two fingerprints differ."""
    return bit_count(left.bitwiseXOR(right))


def hamming_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of matching bits in two fingerprints: about 0.5 for unrelated texts."""
    return 1 - hamming_distance(left, right) / FINGERPRINT_BITS


def table_masks(radius: int, blocks: int) -> list[int]:
    """Return the key bitmask of each hash table as a signed long."""
    if not 0 <= radius < blocks <= FINGERPRINT_BITS:
        raise ValueError(
            f"A radius of {radius} needs more blocks than that, and {FINGERPRINT_BITS} at most."
        )
    boundaries = [FINGERPRINT_BITS * block // blocks for block in range(blocks + 1)]
    block_masks = [(1 << end) - (1 << start) for start, end in pairwise(boundaries)]
    masks = [
        sum(key_blocks) for key_blocks in combinations(block_masks, blocks - radius)
    ]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _choose_num_blocks(count: int, radius: int) -> int:
    """Return the cheapest block count for `count` fingerprints. Results are exact for any choice."""

    def estimate_cost(blocks: int) -> float:
        bucket_size = count / 2 ** (FINGERPRINT_BITS * (blocks - radius) / blocks)
        return comb(blocks, radius) * (_ENTRY_COST_IN_COMPARISONS + bucket_size)

    return min(
        range(radius + 1, FINGERPRINT_BITS + 1),
        key=estimate_cost,
        default=FINGERPRINT_BITS,
    )


def _group_by_fingerprint(fingerprints: DataFrame) -> DataFrame:
    return (
        fingerprints.filter(col("fingerprint").isNotNull())
        .groupBy("fingerprint")
        .agg(F.count("*").alias("copies"), F.min("doc_id").alias("first_id"))
    )


def _with_bucket_counts(entries: DataFrame, key_cols: list[str]) -> DataFrame:
    """Add the bucket size as `count` and drop entries in singleton buckets."""
    return join_aggregated(
        entries, entries.groupBy(*key_cols).count().filter(col("count") > 1), key_cols
    )


def _split_skewed_buckets(skewed: DataFrame, radius: int) -> DataFrame:
    """Split buckets by assigning their varying bits round-robin to `radius` + 1 blocks.

    Each entry is emitted once per block, with its key extended by that block. Neighbours match on
    at least one block. The masks of the preceding blocks are appended to `passed`, so that a pair
    is counted only for its first matching block.
    """
    fingerprint = col("fingerprint")
    bit_masks = long_array(table_masks(FINGERPRINT_BITS - 1, FINGERPRINT_BITS))
    varying_bits = F.filter(bit_masks, lambda bit: bit.bitwiseAND(col("varying")) != 0)

    def build_block_mask(block_index: Column) -> Column:
        block_bits = F.filter(
            varying_bits, lambda _, i: i % (radius + 1) == block_index
        )
        return aggregate(
            block_bits, lit(0).cast("long"), lambda mask, bit: mask.bitwiseOR(bit)
        )

    block_masks = (
        skewed.groupBy(*_BUCKET_KEY)
        .agg(bit_or(fingerprint).bitwiseXOR(bit_and(fingerprint)).alias("varying"))
        .select(
            *_BUCKET_KEY,
            transform(long_array(range(radius + 1)), build_block_mask).alias("masks"),
        )
    )
    return (
        join_aggregated(skewed, block_masks, _BUCKET_KEY)
        .select("*", posexplode("masks").alias("block", "mask"))
        .withColumn("key", col("key").bitwiseOR(fingerprint.bitwiseAND(col("mask"))))
        .withColumn("passed", concat("passed", F.slice("masks", 1, col("block"))))
        .drop("count", "masks", "block", "mask")
    )


def _build_bucket_entries(
    groups: DataFrame,
    masks: list[int],
    radius: int,
    cell_size: int,
    materializer: Materializer,
) -> DataFrame:
    """Return one row per distinct fingerprint and non-singleton bucket that contains it.

    A skewed bucket is replaced by its subtables only if that at least halves its comparisons.
    Splitting does not help when nearly all of its fingerprints are neighbours.
    """
    keys = array(
        *(col("fingerprint").bitwiseAND(lit(mask).cast("long")) for mask in masks)
    )
    entries = groups.select("*", posexplode(keys).alias("table", "key"))
    entries = materializer(_with_bucket_counts(entries, ["table", "key"])).withColumn(
        "passed", long_array([])
    )
    is_skewed = col("count") > _CELLS_PER_BUCKET * cell_size
    final_entries = [entries.filter(~is_skewed)]
    while not (skewed := entries.filter(is_skewed)).isEmpty():
        skewed = skewed.withColumn("parent", struct(*_BUCKET_KEY, "count"))
        split_entries = materializer(
            _with_bucket_counts(_split_skewed_buckets(skewed, radius), _BUCKET_KEY)
        )
        cost_ratio = F.sum(col("count") / col("parent.count") ** 2).alias("work")
        rejected_splits = materializer(
            split_entries.groupBy("parent").agg(cost_ratio).filter("work > 0.5")
        )
        entries = split_entries.join(rejected_splits, "parent", "left_anti").drop(
            "parent"
        )
        final_entries.append(
            skewed.join(rejected_splits, "parent", "left_semi").drop("parent")
        )
        final_entries.append(entries.filter(~is_skewed))
    return union_all(final_entries)


def _build_tiles(
    groups: DataFrame,
    radius: int,
    blocks: int | None,
    cell_size: int,
    materializer: Materializer,
) -> DataFrame:
    """Return a tile of `members` for each cell, and each pair of cells, within a bucket.

    A pair that matches on one of the `earlier` masks is counted in another tile.
    """
    if blocks is None:
        blocks = _choose_num_blocks(groups.count(), radius)
    masks = table_masks(radius, blocks)
    n_cells = ceil_div(col("count"), cell_size)
    cell = shard_id("fingerprint", n_cells)
    other_cell = col("other")
    tile_entries = (
        _build_bucket_entries(groups, masks, radius, cell_size, materializer)
        .withColumn("other", explode(sequence(lit(0).cast("long"), n_cells - 1)))
        .withColumns(
            {"low": least(cell, other_cell), "high": greatest(cell, other_cell)}
        )
    )
    tile_key = [*_BUCKET_KEY, "low", "high"]
    one_cell = col("low") == col("high")
    # NumPy has no nullable integer, so encode a null id as the maximum long plus a validity flag.
    first_id = coalesce(col("first_id").cast("long"), lit(2**63 - 1))
    has_id = col("first_id").isNotNull()
    member = struct("fingerprint", "copies", first_id, has_id, cell > other_cell)
    earlier = concat(F.slice(long_array(masks), 1, col("table")), "passed")
    tiles = (
        spread(tile_entries, *tile_key)
        .groupBy(*tile_key)
        .agg(collect_list(member).alias("members"))
    )
    return tiles.select("members", earlier.alias("earlier"), one_cell.alias("one_cell"))


def _find_near_pairs(
    hashes: np.ndarray,
    in_second_cell: np.ndarray,
    radius: int,
    earlier: list[int],
    one_cell: bool,
) -> _PairBatches:
    """Yield batches of the indices of a tile's pairs within `radius`, with each pair listed once."""
    rows = np.flatnonzero(~in_second_cell)
    columns = np.flatnonzero(in_second_cell | one_cell)
    row_hashes = hashes[rows]
    column_hashes = hashes[columns]
    step = max(_COMPARISON_BATCH_SIZE // max(len(column_hashes), 1), 1)
    for start in range(0, len(row_hashes), step):
        column_offset = start if one_cell else 0
        diff_bits = (
            row_hashes[start : start + step, None] ^ column_hashes[column_offset:]
        ).ravel()
        matches = np.flatnonzero(np.bitwise_count(diff_bits.view(np.uint64)) <= radius)
        if len(matches):
            matches = matches[
                (diff_bits[matches, None] & np.array(earlier, np.int64)).all(axis=1)
            ]
            row, column = np.divmod(matches, len(column_hashes) - column_offset)
            left = rows[start + row]
            right = columns[column_offset + column]
            yield (
                (left[left < right], right[left < right]) if one_cell else (left, right)
            )


def _search_tiles(
    tiles: Iterable[pa.RecordBatch], radius: int
) -> Iterator[tuple[list[np.ndarray], _PairBatches]]:
    """Yield each tile's fingerprints, copy counts, first ids and id validity flags, with its pairs."""
    for batch in tiles:
        fields = [
            field.to_numpy(zero_copy_only=False)
            for field in batch["members"].values.flatten()
        ]
        bounds = pairwise(batch["members"].offsets.to_pylist())
        for (start, end), tile in zip(
            bounds, batch.select(["earlier", "one_cell"]).to_pylist()
        ):
            *member_fields, in_second_cell = (values[start:end] for values in fields)
            yield member_fields, _find_near_pairs(
                member_fields[0], in_second_cell, radius, **tile
            )


def find_hamming_pairs(
    fingerprints: DataFrame,
    radius: int = MAX_HAMMING_DISTANCE,
    blocks: int | None = None,
    cell_size: int = FINGERPRINTS_PER_CELL,
) -> DataFrame:
    """Return all pairs of distinct fingerprints within `radius`: `left` < `right`, and `distance`.

    `fingerprints` has `doc_id` and `fingerprint`; join back to it to map pairs to documents. More
    `blocks` means more hash tables with longer keys. The default is chosen from the input size.
    """

    def emit_pairs(tiles: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (hashes, *_), pairs in _search_tiles(tiles, radius):
            for left, right in pairs:
                ordered_pairs = np.sort([hashes[left], hashes[right]], axis=0)
                if len(left):
                    yield pa.record_batch(list(ordered_pairs), ["left", "right"])

    with scratch_tables(fingerprints.sparkSession) as materializer:
        tiles = _build_tiles(
            materializer(_group_by_fingerprint(fingerprints)),
            radius,
            blocks,
            cell_size,
            materializer,
        )
        pairs = tiles.mapInArrow(emit_pairs, "left long, right long")
        distance = hamming_distance(col("left"), col("right"))
        return materialize(pairs.withColumn("distance", distance))


def with_neighbour_stats(
    fingerprints: DataFrame,
    radius: int = MAX_HAMMING_DISTANCE,
    blocks: int | None = None,
    cell_size: int = FINGERPRINTS_PER_CELL,
) -> DataFrame:
    """Add `n_near`, the number of other rows within `radius`, and `first_near_id` to each row.

    `first_near_id` is the lowest `doc_id` within the radius, including the row's own. Both columns
    are null for a null fingerprint. Neighbours are counted without materializing the pairs.
    `fingerprints` is read twice.
    """

    def count_neighbours(tiles: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (hashes, copies, ids, has_id), pairs in _search_tiles(tiles, radius):
            counts = np.zeros_like(copies)
            first_ids = ids.copy()
            has_first_id = has_id.copy()
            for pair in pairs:
                for src, dst in (pair, pair[::-1]):
                    np.add.at(counts, src, copies[dst])
                    np.minimum.at(first_ids, src, ids[dst])
                    has_first_id[src[has_id[dst]]] = True
            if (has_neighbours := counts > 0).any():
                nullable_ids = pa.array(
                    first_ids[has_neighbours], mask=~has_first_id[has_neighbours]
                )
                yield pa.record_batch(
                    [hashes[has_neighbours], counts[has_neighbours], nullable_ids],
                    columns,
                )

    columns = ["fingerprint", "copies", "first_id"]
    with scratch_tables(fingerprints.sparkSession) as materializer:
        groups = materializer(_group_by_fingerprint(fingerprints))
        tiles = _build_tiles(groups, radius, blocks, cell_size, materializer)
        neighbour_counts = tiles.mapInArrow(
            count_neighbours, ", ".join(f"{name} long" for name in columns)
        )
        totals = materialize(
            groups.union(neighbour_counts)
            .groupBy("fingerprint")
            .agg(
                (F.sum("copies") - 1).alias("n_near"),
                F.min("first_id").alias("first_near_id"),
            )
        )
    rows = fingerprints.drop("n_near", "first_near_id")
    joined = rows.join(totals, rows["fingerprint"] == totals["fingerprint"], "left")
    return joined.drop(totals["fingerprint"])
