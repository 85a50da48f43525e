"""A distributed suffix array over many sequences, with repeat detection from its LCP intervals.

Input DataFrames have a unique `sequence` id and its `symbols`, an array of any orderable type. A
symbol that occurs only once cannot be part of a repeat, so it acts as a separator: suffixes are
taken within *spans* of consecutive repeated symbols, and end where their span ends.
"""

from __future__ import annotations

from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_position,
    coalesce,
    col,
    collect_list,
    element_at,
    inline,
    lead,
    least,
    lit,
    posexplode,
    row_number,
    struct,
    when,
    xxhash64,
    zip_with,
)

from duebook.llm.frames import with_row_number, floor_div, with_increasing_id
from duebook.plans.keyed import union_all
from duebook.plans.lineage import Materializer, evaluate_once
from duebook.plans.tasks import register_pickle_by_value

register_pickle_by_value(__name__)

# The array is scanned in blocks of this many suffixes. Each further pass merges this many blocks.
BLOCK_SUFFIXES = 1024


def _find_repeated_spans(sequences: DataFrame, materializer: Materializer) -> DataFrame:
    """Return each repeated symbol's initial `ranks`, and the `start` and `end` of its span."""
    symbols = sequences.select(
        "sequence", posexplode("symbols").alias("offset", "symbol")
    )
    repeated = (
        symbols.groupBy("symbol").count().filter(col("count") > 1).select("symbol")
    )
    span_window = Window.partitionBy("sequence", "stretch")
    sequence_window = Window.partitionBy("sequence").orderBy("offset")
    return (
        symbols.join(
            with_increasing_id(repeated, ["symbol"], "rank", materializer), "symbol"
        )
        .withColumn("stretch", col("offset") - row_number().over(sequence_window))
        .select(
            "sequence",
            "offset",
            F.min("offset").over(span_window).alias("start"),
            (F.max("offset").over(span_window) + 1).alias("end"),
            array("rank").alias("ranks"),
        )
    )


def _rank_by_prefix_doubling(
    sequences: DataFrame, materializer: Materializer
) -> DataFrame:
    """Return each suffix with the `ranks` of its first 1, 2, 4, ... symbols (Manber and Myers, 1993).

    Each pass ranks only the distinct pairs of adjacent ranks, so duplicate runs are sorted once. A
    span drops out once the prefix width covers it. Its shorter rank list then correctly sorts first.
    """
    suffixes = _find_repeated_spans(sequences, materializer)
    width = 1
    finished = []
    sequence_window = Window.partitionBy("sequence").orderBy("offset")
    while True:
        has_tail = col("offset") + width < col("end")
        pairs = materializer(
            suffixes.withColumn("head", element_at("ranks", -1)).withColumn(
                "tail",
                when(has_tail, lead("head", width).over(sequence_window)).otherwise(-1),
            )
        )
        is_fully_ranked = col("end") - col("start") <= width
        finished.append(pairs.filter(is_fully_ranked).drop("head", "tail"))
        pairs = pairs.filter(~is_fully_ranked)
        if pairs.isEmpty():
            return union_all(finished)
        ranks = with_increasing_id(
            pairs.select("head", "tail").distinct(),
            ["head", "tail"],
            "rank",
            materializer,
        )
        suffixes = (
            pairs.join(ranks, ["head", "tail"])
            .withColumn("ranks", array_append("ranks", col("rank")))
            .drop("head", "tail", "rank")
        )
        width *= 2


def _common_prefix_length(left: Column | str, right: Column | str) -> Column:
    """Return the length of the longest common prefix of two arrays."""
    equal = zip_with(left, right, lambda a, b: a.eqNullSafe(b))
    return (array_position(array_append(equal, False), False) - 1).cast("int")


def _with_lcp(
    suffixes: DataFrame, sequences: DataFrame, materializer: Materializer
) -> DataFrame:
    """Add `lcp`, the length of the longest common prefix of each suffix and its predecessor.

    The ranks bound the LCP to within a factor of two, and comparing symbols gives the exact value.
    Consecutive suffixes whose predecessors are also consecutive stop matching at the same offset,
    so only the last suffix of such a chain is compared.
    """
    current = suffixes.select(
        "position",
        "sequence",
        "offset",
        "ranks",
        (col("end") - col("offset")).alias("length"),
    )
    previous = current.select(
        (col("position") + 1).alias("position"), struct("*").alias("before")
    )
    shared_levels = coalesce(_common_prefix_length("ranks", "before.ranks"), lit(0))
    min_length = least("length", "before.length")
    mismatch_width = F.pow(2, shared_levels).cast("long")
    lcp_bounds = materializer(
        current.join(previous, "position", "left").select(
            "position",
            "sequence",
            "offset",
            col("before.sequence").alias("other"),
            (col("before.offset") - col("offset")).alias("shift"),
            least(min_length, floor_div(mismatch_width, 2)).cast("int").alias("lcp"),
            least(min_length, mismatch_width - 1).cast("int").alias("at_most"),
        )
    )
    is_exact = col("lcp") == col("at_most")
    diagonal_window = Window.partitionBy("sequence", "other", "shift").orderBy("offset")
    chains = (
        lcp_bounds.filter(~is_exact)
        .withColumn("chain", col("offset") - row_number().over(diagonal_window))
        .groupBy("sequence", "other", "shift", "chain")
        .agg(
            collect_list(struct("position", "offset")).alias("members"),
            F.max(col("offset") + col("lcp")).alias("equal_to"),
            F.min(col("offset") + col("at_most")).alias("limit"),
        )
    )
    slice_start = col("equal_to") + 1
    slice_length = col("limit") - col("equal_to")
    current_slices = chains.join(sequences, "sequence").select(
        *chains.columns, F.slice("symbols", slice_start, slice_length).alias("own")
    )
    # Slice inside the join to avoid copying a long sequence for every chain.
    slice_pairs = evaluate_once(
        current_slices.join(sequences.withColumnRenamed("sequence", "other"), "other"),
        theirs=F.slice("symbols", slice_start + col("shift"), slice_length),
    )
    compared = (
        slice_pairs.withColumn(
            "stop", col("equal_to") + _common_prefix_length("own", "theirs")
        )
        .select("sequence", "stop", inline("members"))
        .withColumn("lcp", col("stop") - col("offset"))
    )
    columns = ["position", "sequence", "offset", "lcp"]
    return lcp_bounds.filter(is_exact).select(*columns).union(compared.select(*columns))


def build_suffix_array(
    sequences: DataFrame, materializer: Materializer
) -> tuple[DataFrame, int]:
    """Return the suffix array (`position`, `sequence`, `offset`, `lcp`) and its row count.

    Ties between equal suffixes are broken by a hash of their span. This keeps their neighbours
    aligned across consecutive offsets, and lets most of a large group resolve within its block.
    """
    sort_keys = ["ranks", xxhash64("sequence", "start"), "sequence", "offset"]
    suffixes, total = with_row_number(
        _rank_by_prefix_doubling(sequences, materializer),
        sort_keys,
        "position",
        materializer,
    )
    return (
        _with_lcp(suffixes, sequences.select("sequence", "symbols"), materializer),
        total,
    )


class _Suffix(NamedTuple):
    sequence: int
    offset: int
    position: int
    lcp: int
    source: int | None = None


def _resolve_lcp_intervals(block: pa.Table, is_whole_array: bool) -> pa.Table:
    """Resolve suffixes whose nearest earlier neighbours are in the block, and defer the rest.

    Traverses the LCP intervals bottom-up, propagating only the earliest member of each (Crochemore
    and Ilie, 2008). A resolved suffix is returned with its `source` set and the match length as its
    `lcp`. Suffixes with no earlier match are dropped.
    """
    columns = block.sort_by("position").select(_Suffix._fields[:-1]).to_pydict()
    suffixes = [_Suffix(*values) for values in zip(*columns.values())]
    resolved, stack = [], []
    for current in suffixes + [_Suffix(0, 0, 0, 0)] * is_whole_array:
        while stack and (current.lcp == 0 or current < stack[-1]):
            top = stack[-1]
            if top.lcp and (len(stack) == 1 or top < stack[-2]):
                break
            stack.pop()
            if length := max(top.lcp, current.lcp):
                source = stack[-1] if length == top.lcp else current
                resolved.append(top._replace(lcp=length, source=source.sequence))
            current = current._replace(lcp=min(top.lcp, current.lcp))
        stack.append(current)
    rows = resolved if is_whole_array else resolved + stack
    columns = zip(*rows) if rows else [()] * len(_Suffix._fields)
    return pa.table(
        [pa.array(values, pa.int64()) for values in columns], names=_Suffix._fields
    )


def find_longest_previous_matches(
    sequences: DataFrame,
    materializer: Materializer,
    block_suffixes: int = BLOCK_SUFFIXES,
) -> DataFrame:
    """Return the `length` of the longest earlier match for each `sequence` and `offset`.

    A match is earlier if it starts in a sequence with a lower id, or at a lower offset of the same
    sequence. `source` is a sequence containing such a match. Offsets without one are omitted.
    """
    pending, total = build_suffix_array(sequences, materializer)
    schema = ", ".join(f"`{name}` long" for name in _Suffix._fields)

    def run_pass(suffixes: DataFrame, block_size: int) -> DataFrame:
        def resolve_block(block: pa.Table) -> pa.Table:
            return _resolve_lcp_intervals(block, block_size >= total)

        blocks = suffixes.withColumn(
            "block", floor_div(col("position"), block_size)
        ).groupBy("block")
        return materializer(blocks.applyInArrow(resolve_block, schema))

    resolved, block_size = [], 1
    while not resolved or block_size < total:
        block_size *= block_suffixes
        pass_result = run_pass(pending, block_size)
        resolved.append(pass_result.filter(col("source").isNotNull()))
        pending = pass_result.filter(col("source").isNull())
    return union_all(resolved).select(
        "sequence",
        col("offset").cast("int"),
        col("lcp").cast("int").alias("length"),
        "source",
    )
