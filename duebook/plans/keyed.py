"""Keyed row selection: latest per key, top N per group, and upserts.

Each reduces its input before the shuffle, so a skewed key sends only a few rows per input task.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    col,
    lit,
    max_by,
    row_number,
    struct,
    when,
)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames that have the same column names."""
    return reduce(DataFrame.unionByName, dfs)


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest `order_by` values for each key. Nulls rank lowest."""
    value_columns = [name for name in df.columns if name not in keys]
    latest = max_by(struct(*value_columns), struct(*order_by)).alias("_latest")
    return df.groupBy(*keys).agg(latest).select(*keys, "_latest.*")


def get_top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first `n` rows of each group, numbered from 1 in a `position` column.

    For limits up to `spark.sql.optimizer.windowGroupLimitThreshold`, Spark applies the limit in
    every input task as well as after the shuffle.
    """
    position = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("position", position).filter(col("position") <= n)


def upsert_by_key(
    target_df: DataFrame, incoming_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Upsert whole rows, adding an `action` column: 'inserted', 'replaced' or 'kept'.

    A matched row is overwritten entirely, so columns missing from `incoming_df` become null. Rows
    on either side are deduplicated by key in the same single shuffle.
    """
    combined_df = target_df.withColumn("_incoming", lit(False)).unionByName(
        incoming_df.withColumn("_incoming", lit(True)), allowMissingColumns=True
    )
    value_columns = [
        name for name in combined_df.columns if name not in (*keys, "_incoming")
    ]
    action = (
        when(bool_and("_incoming"), "inserted")
        .when(bool_or("_incoming"), "replaced")
        .otherwise("kept")
    )
    return (
        combined_df.groupBy(*keys)
        .agg(
            action.alias("action"),
            max_by(struct(*value_columns), "_incoming").alias("_row"),
        )
        .select(*keys, "action", "_row.*")
    )
