"""Split conversations into bounded chunks so that very long ones are distributed across tasks.

A turns table has `conv_id`, `turn`, `role` and `text`. A chunks table has `conv_id`, `piece` (the
zero-based chunk index), `whole` and `turns`, an ordered array of turn, role and text. Nearly every
conversation fits in a single chunk, in which case `whole` is true.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
)

from duebook.llm.frames import with_row_number, floor_div
from duebook.plans.joins import join_aggregated
from duebook.plans.lineage import materialize, scratch_tables

_TURN_ORDER = ["turn", "role", "text"]


def _collect_turns(df: DataFrame, *keys: str) -> DataFrame:
    turns = sort_array(collect_list(struct(*_TURN_ORDER))).alias("turns")
    return df.repartition(*keys).groupBy(*keys).agg(turns)


def _split_into_chunks(df: DataFrame, max_chunk_turns: int) -> DataFrame:
    with scratch_tables(df.sparkSession) as materializer:
        df, _ = with_row_number(df, ["conv_id", *_TURN_ORDER], "position", materializer)
        starts = df.groupBy("conv_id").agg(F.min("position").alias("start"))
        chunk_index = floor_div(col("position") - col("start"), max_chunk_turns)
        indexed = join_aggregated(df, starts, "conv_id").withColumn(
            "piece", chunk_index
        )
        return materialize(_collect_turns(indexed, "conv_id", "piece"))


def chunk_conversations(turns: DataFrame, max_chunk_turns: int) -> DataFrame:
    """Group each conversation's turns into chunks of at most `max_chunk_turns`.

    Turns are ordered by number, nulls first, with ties broken by role and then text. Duplicate rows
    are kept. A null role or text becomes an empty string, rows with a null `conv_id` are dropped,
    and other columns are ignored. The texts of single-chunk conversations are shuffled only once.
    """
    normalized = turns.filter(col("conv_id").isNotNull()).select(
        "conv_id",
        col("turn").cast("long"),
        *(
            coalesce(col(name).cast("string"), lit("")).alias(name)
            for name in _TURN_ORDER[1:]
        ),
    )
    turn_counts = normalized.groupBy("conv_id").count()
    long_ids = materialize(
        turn_counts.filter(col("count") > max_chunk_turns).select("conv_id")
    )
    short_conversations = _collect_turns(
        normalized.join(long_ids, "conv_id", "left_anti"), "conv_id"
    )
    whole_chunks = short_conversations.selectExpr(
        "conv_id", "0L AS piece", "turns", "true AS whole"
    )
    if long_ids.isEmpty():
        return whole_chunks
    split_chunks = _split_into_chunks(
        normalized.join(long_ids, "conv_id", "left_semi"), max_chunk_turns
    )
    return whole_chunks.unionByName(split_chunks.withColumn("whole", lit(False)))


def explode_turns(chunks: DataFrame) -> DataFrame:
    """Explode chunks, such as repaired ones, into a turns table numbered from 0 per conversation."""
    window = Window.partitionBy("conv_id").orderBy("piece")
    sizes = chunks.filter("NOT whole").select(
        "conv_id", "piece", size("turns").alias("size")
    )
    starts = sizes.withColumn("start", F.sum("size").over(window) - col("size"))
    joined = chunks.join(materialize(starts), ["conv_id", "piece"], "left")
    return joined.select("conv_id", "start", posexplode("turns")).selectExpr(
        "conv_id", "coalesce(start, 0) + pos AS turn", "col.role", "col.text"
    )
