"""Join helpers for skewed keys.

These helpers use no broadcast hints. Spark broadcasts a side only when its size is under
`spark.sql.autoBroadcastJoinThreshold` and otherwise shuffles, in which case adaptive query
execution (AQE) splits skewed partitions. That handles a plain fact-to-dimension join. These helpers
handle the joins that AQE cannot split.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from duebook.plans.lineage import evaluate_once

AllowedValues = Sequence | DataFrame | None


def join_aggregated(
    fact_df: DataFrame,
    aggregated_df: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join facts to a DataFrame that was just aggregated or deduplicated on the join key.

    Spark would reuse the aggregate's partitioning, but it splits skewed partitions only when both
    sides come directly from a shuffle. Regenerating the join key costs one extra shuffle of the
    smaller side and keeps the join eligible for skew handling.
    """
    keys = [on] if isinstance(on, str) else list(on)
    return fact_df.join(
        evaluate_once(aggregated_df, **{key: col(key) for key in keys}), keys, how
    )


def filter_by_values(
    df: DataFrame, column: str, allowed_values: AllowedValues
) -> DataFrame:
    """Keep rows whose `column` is in a list or single-column DataFrame. `None` keeps all rows."""
    if isinstance(allowed_values, str):
        raise TypeError(
            f"The choices for {column} must be a list, not the text {allowed_values!r}."
        )
    if allowed_values is None:
        return df
    if isinstance(allowed_values, DataFrame):
        filtered_df = join_aggregated(
            df, allowed_values.toDF(column).distinct(), column, "left_semi"
        )
        return filtered_df.select(*df.columns)
    return df.filter(col(column).isin(list(allowed_values)))


def left_join_children(parents: DataFrame, children: DataFrame, key: str) -> DataFrame:
    """Left join parents to children, where `key` identifies the parent and children may be skewed.

    AQE never splits the right side of a left join. To allow an inner join instead, this adds an
    all-null child row for each childless parent, found with an anti join on the key column alone.
    """
    childless_keys = parents.select(key).join(
        children.select(key).distinct(), key, "left_anti"
    )
    return parents.join(
        children.unionByName(childless_keys, allowMissingColumns=True), key
    )
