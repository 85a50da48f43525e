"""Dashboard report filters and the functions that apply them to messages and the ledger."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from duebook.functions.text import extract_abn
from duebook.functions.times import (
    to_naive_datetime,
    day,
    days,
    timestamp_literal,
    to_local_time,
)
from duebook.plans.joins import AllowedValues, filter_by_values

LOCAL_ZONE = "Australia/ACT"

# The ledger move types that make up each document class.
INVOICE_MOVE_TYPES = ("in_invoice", "out_invoice")
CREDIT_NOTE_MOVE_TYPES = ("in_refund", "out_refund")


@dataclass(frozen=True)
class Selection:
    """A report's time window `[start, end)` and the allowed values for each filter.

    `None` disables a filter, and an empty list matches nothing. Companies and vendors may also be
    given as a single-column DataFrame, for lists too large to pass as literals.
    """

    start: date | datetime | None = None
    end: date | datetime | None = None
    companies: AllowedValues = None
    vendor_abns: AllowedValues = None
    vendor_names: AllowedValues = None
    po_numbers: Sequence[str] | None = None
    document_types: Sequence[str] | None = ("Invoice", "CreditNote")
    sources: Sequence[str] | None = ("e-invoice", "ocr")
    time_zone: str = LOCAL_ZONE

    def __post_init__(self) -> None:
        if (
            self.start
            and self.end
            and to_naive_datetime(self.end) < to_naive_datetime(self.start)
        ):
            raise ValueError(
                f"The window ends ({self.end}) before it starts ({self.start})."
            )


def filter_by_company(
    df: DataFrame, column: str, report_filter: Selection
) -> DataFrame:
    """Filter to the selected companies. Rows with a null company are always dropped."""
    return filter_by_values(
        df.filter(col(column).isNotNull()), column, report_filter.companies
    )


def is_type_selected(column: str, report_filter: Selection) -> Column:
    """Return whether the document type matches the filter. A null type always matches."""
    if report_filter.document_types is None:
        return lit(True)
    return col(column).isNull() | col(column).isin(list(report_filter.document_types))


def event_time() -> Column:
    """Return the time a message was sent, falling back to the time it was stored."""
    return coalesce("offset_date_time", "created_date_time")


def _in_window(
    timestamp: Column, report_filter: Selection, margin_days: int = 0
) -> Column:
    condition = lit(True)
    if report_filter.start is not None:
        condition &= timestamp >= timestamp_literal(report_filter.start) - days(
            margin_days
        )
    if report_filter.end is not None:
        condition &= timestamp < timestamp_literal(report_filter.end) + days(
            margin_days
        )
    return condition


def filter_messages(
    messages: DataFrame,
    report_filter: Selection,
    *,
    local_window: bool = False,
    by_envelope_type: bool = False,
) -> DataFrame:
    """Return the messages that match the filter, with an added `sender_abn` column.

    With `local_window`, the window is interpreted in the filter's time zone rather than UTC.
    Most reports take the document type from the attached invoice; `by_envelope_type` filters on
    the type declared in the message envelope.
    """
    # `coalesce` and time zone conversions cannot be pushed down to Parquet. Filter on the raw
    # columns, with a one-day margin for local time, so the scan can skip files and row groups.
    margin_days = 1 if local_window else 0
    sent_at = col("offset_date_time")
    stored_at = col("created_date_time")
    condition = _in_window(sent_at, report_filter, margin_days) | (
        sent_at.isNull() & _in_window(stored_at, report_filter, margin_days)
    )
    if local_window:
        # Time zone conversion is slow and only matters within a day of the window boundaries.
        in_inner_window = _in_window(event_time(), report_filter, margin_days=-1)
        condition &= in_inner_window | _in_window(
            to_local_time(event_time(), report_filter.time_zone), report_filter
        )
    if by_envelope_type:
        condition &= is_type_selected("type_", report_filter)

    filtered_df = filter_by_company(
        messages.filter(condition), "legal_entity_id", report_filter
    )
    with_sender = filtered_df.withColumn("sender_abn", extract_abn("sender_value"))
    return filter_by_values(with_sender, "sender_abn", report_filter.vendor_abns)


def filter_moves(moves: DataFrame, report_filter: Selection) -> DataFrame:
    """Return the invoices and credit notes that match the filter, ignoring its vendor criteria.

    Adds `document_class`, and renames `id` to `move_id` and the capture channel to `source`.
    """
    document_class = when(
        col("move_type").isin(*INVOICE_MOVE_TYPES), "Invoice"
    ).otherwise("CreditNote")
    filtered_df = (
        filter_by_company(moves, "company_id", report_filter)
        .filter(col("move_type").isin(*INVOICE_MOVE_TYPES, *CREDIT_NOTE_MOVE_TYPES))
        .withColumn("document_class", document_class)
        .withColumnsRenamed({"id": "move_id", "invoice_type_e_invoice": "source"})
    )
    if report_filter.start is not None:
        filtered_df = filtered_df.filter(
            col("invoice_date") >= day(report_filter.start)
        )
    if report_filter.end is not None:
        filtered_df = filtered_df.filter(col("invoice_date") < day(report_filter.end))
    filtered_df = filter_by_values(filtered_df, "source", report_filter.sources)
    return filter_by_values(filtered_df, "document_class", report_filter.document_types)


def filter_by_vendor(
    moves: DataFrame, partners: DataFrame, report_filter: Selection
) -> DataFrame:
    """Filter moves to the selected vendor names, adding `vendor_name` and `vendor_abn`."""
    vendors = partners.filter(col("name").isNotNull()).select(
        col("id").alias("partner_id"),
        col("name").alias("vendor_name"),
        col("vat").alias("vendor_abn"),
    )
    return moves.join(
        filter_by_values(vendors, "vendor_name", report_filter.vendor_names),
        "partner_id",
    )


def filter_ledger(
    moves: DataFrame, partners: DataFrame, report_filter: Selection
) -> DataFrame:
    """Filter ledger entries by company, date, source, document class and vendor name."""
    return filter_by_vendor(filter_moves(moves, report_filter), partners, report_filter)
