"""DataFrame and column helpers shared by the corpus operators."""

from __future__ import annotations

import json
from collections.abc import Iterable
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    call_function,
    col,
    from_json,
    get,
    lit,
    monotonically_increasing_id,
    pmod,
    shiftright,
    xxhash64,
)

from duebook.plans.lineage import Materializer

# `monotonically_increasing_id` stores the row number in the low 33 bits, below the partition id.
_ROW_BITS = 33


def long_array(values: Iterable[int]) -> Column:
    """Build a constant array, sent to the JVM as one literal rather than element by element."""
    return from_json(lit(json.dumps([int(value) for value in values])), "array<long>")


def floor_div(dividend: Column, divisor: Column | int) -> Column:
    """Divide non-negative integers, rounding down, with no floating-point precision loss."""
    return call_function("div", dividend.cast("long"), lit(divisor).cast("long"))


def ceil_div(dividend: Column, divisor: Column | int) -> Column:
    """Divide like `floor_div`, but round up."""
    return floor_div(dividend + divisor - 1, divisor)


def shard_id(key: Column | str, num_shards: Column | int) -> Column:
    """Hash `key` uniformly into [0, `num_shards`). Deterministic across task retries."""
    return pmod(xxhash64(key), lit(num_shards).cast("long"))


def select_docs_with_id(docs: DataFrame) -> DataFrame:
    """Select `doc_id`, `text` and `text_hash` for rows with a non-null id."""
    texts = docs.select(col("doc_id").cast("long"), col("text").cast("string"))
    return texts.filter(col("doc_id").isNotNull()).withColumn(
        "text_hash", xxhash64("text")
    )


def with_increasing_id(
    df: DataFrame,
    order_by: list[Column | str],
    col_name: str,
    materializer: Materializer,
) -> DataFrame:
    """Add non-consecutive ids that increase in `order_by` order, using a distributed sort."""
    return materializer(
        df.orderBy(*order_by).withColumn(col_name, monotonically_increasing_id())
    )


def with_row_number(
    df: DataFrame,
    order_by: list[Column | str],
    col_name: str,
    materializer: Materializer,
) -> tuple[DataFrame, int]:
    """Add zero-based row numbers in `order_by` order and return the result with its row count.

    Only one count per partition is collected to the driver.
    """
    indexed_df = with_increasing_id(df, order_by, col_name, materializer)
    partition_id = shiftright(col_name, _ROW_BITS).cast("int")
    partition_sizes = dict(indexed_df.groupBy(partition_id).count().collect())
    offsets = [
        0,
        *accumulate(
            partition_sizes.get(index, 0)
            for index in range(max(partition_sizes, default=0) + 1)
        ),
    ]
    row_in_partition = col(col_name).bitwiseAND((1 << _ROW_BITS) - 1)
    return (
        indexed_df.withColumn(
            col_name, get(long_array(offsets), partition_id) + row_in_partition
        ),
        offsets[-1],
    )
