"""Late payment metrics for e-invoices: aging buckets, flat-rate penalties and days to pay."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    explode,
    lit,
    percentile_approx,
    when,
)

from duebook.functions.text import or_default, or_unknown
from duebook.functions.times import (
    day,
    days,
    days_between,
    timestamp_literal,
    to_local_time,
    whole_days_between,
)
from duebook.operators.messages import rename_invoice_keys, rename_message_keys
from duebook.operators.selection import Selection, filter_messages, is_type_selected

# An e-invoice must be paid within this many days of receipt.
PAYMENT_TERM_DAYS = 5
# Invoices more than this many days past due fall into the oldest aging bucket.
LONG_OVERDUE_DAYS = 5
DAYS_PER_YEAR = 365

# Accuracy for `percentile_approx`: the rank error is at most the row count divided by this value.
QUANTILE_ACCURACY = 10_000


def _overdue_bucket(as_of: Column) -> Column:
    days_overdue = datediff(as_of, "payment_due_date")
    return when(
        days_overdue > LONG_OVERDUE_DAYS, f"Overdue > {LONG_OVERDUE_DAYS} days"
    ).when(days_overdue > 0, "Overdue")


def _with_aging_bucket(
    messages: DataFrame, invoices: DataFrame, report_filter: Selection, as_of: date
) -> DataFrame:
    eligible_invoices = rename_invoice_keys(invoices).filter(
        col("paid_status").isNotNull()
        & col("payment_due_date").isNotNull()
        & col("access_point_received_date").isNotNull()
        & is_type_selected("document_type", report_filter)
    )
    overdue_bucket = when(col("paid_status") != "Paid", _overdue_bucket(day(as_of)))
    return (
        rename_message_keys(filter_messages(messages, report_filter, local_window=True))
        .join(eligible_invoices, "invoice_id")
        .withColumn("bucket", or_default(overdue_bucket, "Upcoming / Paid"))
    )


def payment_aging(
    messages: DataFrame, invoices: DataFrame, report_filter: Selection, as_of: date
) -> DataFrame:
    """Count messages per legal entity and aging bucket. An invoice sent twice counts twice."""
    bucketed_df = _with_aging_bucket(messages, invoices, report_filter, as_of)
    return bucketed_df.groupBy("legal_entity_id", "bucket").agg(
        count("*").alias("invoice_count")
    )


def late_payment_flat_penalty(
    messages: DataFrame,
    invoices: DataFrame,
    report_filter: Selection,
    as_of: date,
    annual_rate: Decimal,
) -> DataFrame:
    """Compute each message's aging bucket, days late and penalty at a flat annual rate.

    `annual_rate` is a fraction. The delay is the number of days from receipt to payment (or to
    `as_of` if unpaid), minus the payment term. It does not depend on the due date or paid status.
    """
    received_at = col("access_point_received_date")
    accrual_end = coalesce("erp_date_paid", timestamp_literal(as_of))
    delay_days = when(
        accrual_end > received_at + days(PAYMENT_TERM_DAYS),
        whole_days_between(received_at, accrual_end) - PAYMENT_TERM_DAYS,
    )
    # Narrow decimal types keep the product exact, and dividing last means rounding only once.
    rate = lit(Decimal(str(annual_rate)))
    penalty_numerator = (
        col("total_invoice_amount") * rate * delay_days.cast("decimal(7,0)")
    )
    return _with_aging_bucket(messages, invoices, report_filter, as_of).select(
        "legal_entity_id",
        "message_id",
        "bucket",
        "sender_abn",
        "invoice_number",
        "invoice_external_id",
        delay_days.alias("delay_days"),
        (penalty_numerator / DAYS_PER_YEAR).cast("decimal(18,2)").alias("penalty"),
        to_local_time(received_at, report_filter.time_zone).alias("received_local"),
        "payment_due_date",
        "erp_date_paid",
        "amount_without_tax",
        "total_invoice_amount",
        "currency_code",
        "paid_status",
        to_local_time("created_date_time", report_filter.time_zone).alias(
            "created_local"
        ),
    )


def _distinct_entity_invoices(messages: DataFrame, invoices: DataFrame) -> DataFrame:
    """Return one row per invoice and receiving legal entity, deduplicating resent invoices."""
    pairs = rename_message_keys(messages).select("legal_entity_id", "invoice_id")
    distinct_pairs = pairs.filter(col("legal_entity_id").isNotNull()).distinct()
    return distinct_pairs.join(rename_invoice_keys(invoices), "invoice_id")


def payment_aging_history(
    messages: DataFrame, invoices: DataFrame, dates: Sequence[date]
) -> DataFrame:
    """Aggregate open invoices by aging bucket as of the start of each date.

    An invoice is open from receipt until payment. The current paid status is ignored because it
    does not reflect historical state. All dates are computed in a single pass over the data.
    """
    as_of = col("as_of")
    start_of_day = as_of.cast("timestamp_ntz")
    paid_at = col("erp_date_paid")
    was_open = (col("access_point_received_date") < start_of_day) & (
        paid_at.isNull() | (paid_at >= start_of_day)
    )
    return (
        _distinct_entity_invoices(
            messages, invoices.filter(col("payment_due_date").isNotNull())
        )
        .withColumn(
            "as_of", explode(array(*map(day, sorted(set(dates)))).cast("array<date>"))
        )
        .filter(was_open)
        .groupBy(
            "legal_entity_id",
            "as_of",
            or_unknown("currency_code").alias("currency_code"),
            or_default(_overdue_bucket(as_of), "Upcoming").alias("bucket"),
        )
        .agg(
            count("*").alias("invoice_count"),
            F.sum("total_invoice_amount").alias("open_amount"),
        )
    )


def payment_time_quantiles(
    messages: DataFrame, invoices: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Compute approximate percentiles of the days from receipt to payment, per legal entity.

    Counts are exact. Invoices with a payment date before their receipt date are excluded.
    """
    received_at = col("access_point_received_date")
    paid_at = col("erp_date_paid")
    on_time_column = f"paid_within_{PAYMENT_TERM_DAYS}_days"
    quantiles = percentile_approx(
        days_between(received_at, paid_at),
        [percent / 100 for percent in percentiles],
        QUANTILE_ACCURACY,
    )
    return (
        _distinct_entity_invoices(messages, invoices.filter(paid_at >= received_at))
        .groupBy("legal_entity_id")
        .agg(
            count("*").alias("invoice_count"),
            count_if(paid_at <= received_at + days(PAYMENT_TERM_DAYS)).alias(
                on_time_column
            ),
            *(
                quantiles[i].alias(f"p{percent}_days")
                for i, percent in enumerate(percentiles)
            ),
        )
    )
