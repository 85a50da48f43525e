"""Compute simple interest on late ledger invoices, using the daily rate in effect on each late day.

Late days are never exploded into one row per day. Each overdue date range is intersected with each
rate period, so a day with no rate is not counted and a day with two rates is counted twice. Amounts
stay exact decimals until a single final rounding to cents (half away from zero).
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    count,
    create_map,
    date_add,
    datediff,
    desc,
    explode,
    greatest,
    last_day,
    least,
    lit,
    size,
    struct,
)

from duebook.functions.text import or_unknown
from duebook.functions.times import day, days, month_starts
from duebook.operators.ledger import select_voucher_attributes, with_lookup_name
from duebook.operators.selection import Selection, filter_moves, filter_by_vendor
from duebook.plans.keyed import get_top_n_per_group
from duebook.plans.lineage import evaluate_once

# Days from receipt until payment is due, by invoice capture method.
GRACE_DAYS = {"e-invoice": 5, "ocr": 20}

# Up to this many rate periods are inlined in the query plan as literals, which avoids a shuffle.
MAX_INLINE_PERIODS = 200

_RATE_SUM_TYPE = "decimal(19,10)"
_PERIODS_SCHEMA = (
    "array<struct<start_date: date, end_date: date, daily_rate: decimal(12,10)>>"
)


def find_late_moves(
    moves: DataFrame,
    vouchers: DataFrame,
    partners: DataFrame,
    orders: DataFrame,
    selection: Selection,
    as_of: date,
    grace_days: Mapping[str, int] = GRACE_DAYS,
) -> DataFrame:
    """Return late posted moves not marked paid in the ledger, with their overdue date range.

    The range runs from `first_day` (the day after `due_at`) through `last_day` (the external
    payment date, or `as_of` if there is none). Moves with no purchase order pass any order filter.
    """
    unpaid = filter_moves(moves, selection).filter(
        (col("state") == "posted") & (col("payment_state") != "paid")
    )
    grace_days_map = create_map(
        *(lit(item) for pair in grace_days.items() for item in pair)
    )
    late_moves = (
        unpaid.join(select_voucher_attributes(vouchers), "voucher_id")
        .withColumn("due_at", col("received_at") + days(grace_days_map[col("source")]))
        .withColumn("first_day", date_add(col("due_at").cast("date"), 1))
        .withColumn("last_day", coalesce("external_payment_date", day(as_of)))
        .filter(col("first_day") <= col("last_day"))
    )
    if selection.po_numbers is not None:
        is_selected = col("name").isin(list(selection.po_numbers)).eqNullSafe(True)
        excluded_orders = orders.filter(~is_selected).select(
            col("id").alias("order_id")
        )
        late_moves = late_moves.join(excluded_orders, "order_id", "left_anti")
    return filter_by_vendor(late_moves, partners, selection)


def _overlap_days(start: Column, end: Column) -> Column:
    return datediff(least("last_day", end), greatest("first_day", start)) + 1


def _cumulative_rate(day_count: Column, daily_rate: Column) -> Column:
    return (day_count.cast("decimal(7,0)") * daily_rate).cast(_RATE_SUM_TYPE)


def _accrue_inline(overdue_ranges: DataFrame, periods: list[Row]) -> DataFrame:
    rate_schedule = array(
        *(struct(day(start), day(end), lit(rate)) for start, end, rate in periods)
    ).cast(_PERIODS_SCHEMA)

    def overlap(period: Column) -> Column:
        return _overlap_days(period["start_date"], period["end_date"])

    def add_rate(acc: Column, period: Column) -> Column:
        period_rate = _cumulative_rate(overlap(period), period["daily_rate"])
        return coalesce((acc + period_rate).cast(_RATE_SUM_TYPE), acc, period_rate)

    return (
        evaluate_once(
            overdue_ranges,
            periods=F.filter(rate_schedule, lambda period: overlap(period) > 0),
        )
        .filter(size("periods") > 0)
        .select(
            *overdue_ranges.columns,
            aggregate(
                "periods",
                lit(0).cast("long"),
                lambda acc, period: acc + overlap(period),
            ).alias("delay_days"),
            aggregate("periods", lit(None).cast(_RATE_SUM_TYPE), add_rate).alias(
                "rate_sum"
            ),
        )
    )


def _accrue_by_join(overdue_ranges: DataFrame, periods: DataFrame) -> DataFrame:
    start = col("start_date")
    end = col("end_date")
    month = col("rate_month")
    monthly_periods = periods.withColumn(
        "rate_month", explode(month_starts(start, end))
    )
    overlap = _overlap_days(greatest(start, month), least(end, last_day(month)))
    overdue_months = month_starts(col("first_day"), col("last_day"))
    return (
        overdue_ranges.withColumn("rate_month", explode(overdue_months))
        .join(monthly_periods, "rate_month")
        .filter(overlap > 0)
        .groupBy(*overdue_ranges.columns)
        .agg(
            F.sum(overlap).alias("delay_days"),
            F.sum(_cumulative_rate(overlap, col("daily_rate")))
            .cast(_RATE_SUM_TYPE)
            .alias("rate_sum"),
        )
    )


def accrue_interest(
    overdue_ranges: DataFrame,
    rates: DataFrame,
    max_inline_periods: int = MAX_INLINE_PERIODS,
) -> DataFrame:
    """Add `delay_days` and unrounded `accrued` interest to distinct overdue date ranges.

    Ranges that overlap no rate period are dropped. A rate schedule longer than `max_inline_periods`
    is joined by calendar month instead of inlined, with the same result.
    """
    periods = rates.filter(col("start_date") <= col("end_date")).select(
        "start_date", "end_date", "daily_rate"
    )
    collected_periods = periods.take(max_inline_periods + 1)
    if len(collected_periods) <= max_inline_periods:
        with_rates = _accrue_inline(overdue_ranges, collected_periods)
    else:
        with_rates = _accrue_by_join(overdue_ranges, periods)
    return with_rates.withColumn("accrued", col("amount_total") * col("rate_sum")).drop(
        "rate_sum"
    )


def _compute_interest_owed(
    late_moves: DataFrame, rates: DataFrame, currencies: DataFrame
) -> DataFrame:
    with_interest = accrue_interest(late_moves, rates).withColumn(
        "interest", col("accrued").cast("decimal(18,2)")
    )
    return with_lookup_name(with_interest, "currency_id", currencies, "currency")


def late_payment_daily_interest(
    late_moves: DataFrame, rates: DataFrame, orders: DataFrame, currencies: DataFrame
) -> DataFrame:
    """Compute the interest owed on each move returned by `find_late_moves`."""
    return with_lookup_name(
        _compute_interest_owed(late_moves, rates, currencies),
        "order_id",
        orders,
        "po_number",
    ).select(
        "company_id",
        "move_id",
        "ref",
        "vendor_name",
        "vendor_abn",
        "source",
        "po_number",
        "invoice_date",
        "received_at",
        "due_at",
        "external_payment_date",
        "delay_days",
        "interest",
        "amount_total",
        "currency",
        lit("unpaid").alias("payment_state"),
        "erp_state",
        col("create_date").alias("processed_at"),
    )


def interest_accrual_by_month(
    late_moves: DataFrame, rates: DataFrame, currencies: DataFrame
) -> DataFrame:
    """Aggregate interest on the output of `find_late_moves` by company, currency and accrual month."""
    monthly_ranges = (
        late_moves.select(
            "company_id",
            "move_id",
            "currency_id",
            "amount_total",
            "first_day",
            "last_day",
        )
        .withColumn("month", explode(month_starts(col("first_day"), col("last_day"))))
        .withColumn("first_day", greatest("first_day", "month"))
        .withColumn("last_day", least("last_day", last_day("month")))
    )
    return (
        with_lookup_name(
            accrue_interest(monthly_ranges, rates),
            "currency_id",
            currencies,
            "currency",
        )
        .groupBy("company_id", or_unknown("currency").alias("currency"), "month")
        .agg(
            count("*").alias("invoice_count"),
            F.sum("delay_days").alias("delay_days"),
            F.sum("accrued").cast("decimal(28,2)").alias("interest"),
        )
    )


def vendor_interest_ranking(
    late_moves: DataFrame, rates: DataFrame, currencies: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the `top_n` vendors by interest owed, per company and currency."""
    vendor_totals = (
        _compute_interest_owed(late_moves, rates, currencies)
        .filter(col("interest").isNotNull())
        .withColumn("currency", or_unknown("currency"))
        .groupBy("company_id", "currency", "partner_id", "vendor_name")
        .agg(
            count("*").alias("invoice_count"),
            F.sum("interest").alias("interest"),
            F.max("delay_days").alias("max_delay_days"),
        )
    )
    group_cols = ["company_id", "currency"]
    return get_top_n_per_group(
        vendor_totals, group_cols, [desc("interest"), "partner_id"], top_n
    ).select(
        *group_cols,
        "position",
        "partner_id",
        "vendor_name",
        "invoice_count",
        "interest",
        "max_delay_days",
    )
