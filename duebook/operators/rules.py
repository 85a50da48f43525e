"""Backfills and data quality checks for vouchers and purchase orders."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, inline_outer, struct, when

from duebook.functions.text import null_if_empty


def backfill_order_number(vouchers: DataFrame) -> DataFrame:
    """Fill empty order numbers from `reference` and switch those vouchers to contract matching.

    Returns all vouchers with an added `changed` flag. Whitespace-only strings are not empty.
    """
    needs_backfill = (
        null_if_empty("order_number").isNull() & null_if_empty("reference").isNotNull()
    )
    return vouchers.withColumns(
        {
            "order_number": when(needs_backfill, col("reference")).otherwise(
                col("order_number")
            ),
            "type_of_match": when(needs_backfill, "contract").otherwise(
                col("type_of_match")
            ),
            "changed": needs_backfill,
        }
    )


def propagate_vendor_field(
    orders: DataFrame, partners: DataFrame, column: str = "custom_1"
) -> DataFrame:
    """Copy a string column from each vendor to its orders, using '' if no vendor matches.

    Returns all orders with an added `changed` flag.
    """
    vendors = partners.select(
        col("id").alias("partner_id"), struct(column).alias("vendor")
    )
    new_value = when(col("vendor").isNull(), "").otherwise(col("vendor")[column])
    return (
        orders.join(vendors, "partner_id", "left")
        .withColumns({column: new_value, "changed": ~new_value.eqNullSafe(col(column))})
        .select(*orders.columns, "changed")
    )


def count_component_mismatches(orders: DataFrame, components: DataFrame) -> DataFrame:
    """Count the lines of each order where `component_1` is not the parent of `component_2`.

    The comparison is null-safe, so an order without lines has no mismatches.
    """
    parent_lookup = components.select(col("code").alias("component_2"), "parent_code")
    mismatch_count = count_if(~col("component_1").eqNullSafe(col("parent_code")))
    return (
        orders.select(col("id").alias("order_id"), inline_outer("order_lines"))
        .join(parent_lookup, "component_2", "left")
        .groupBy("order_id")
        .agg((mismatch_count > 0).alias("mismatch"), mismatch_count.alias("bad_lines"))
    )
