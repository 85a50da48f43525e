"""The panels of the e-invoice dashboard, for all companies and vendors."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from duebook.functions.times import to_local_time
from duebook.jobs.dashboard import (
    Dashboard,
    summarize_panels,
    refresh_dashboard,
    compute_panel,
)
from duebook.operators import selection
from duebook.plans.lineage import new_work_folder_path
from duebook.queries.period import ANNUAL_PENALTY_RATE, AS_OF, FINANCIAL_YEAR
from duebook.sources.tables import Tables


def _build_dashboard(spark: SparkSession, data_dir: str) -> Dashboard:
    return Dashboard(
        Tables(spark, data_dir), FINANCIAL_YEAR, AS_OF, ANNUAL_PENALTY_RATE
    )


def message_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return messages in any state with receipt, delivery and invoice details, newest first."""
    return compute_panel(_build_dashboard(spark, data_dir), "message_log")


def accepted_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count accepted e-invoices per legal entity."""
    return compute_panel(_build_dashboard(spark, data_dir), "accepted_count")


def accepted_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return accepted messages with vendor, delivery, amount and payment details, newest first."""
    return compute_panel(_build_dashboard(spark, data_dir), "accepted_detail")


def rejected_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rejected e-invoices per legal entity."""
    return compute_panel(_build_dashboard(spark, data_dir), "rejected_count")


def rejected_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rejected messages with their rejection reason and local time, newest first."""
    return compute_panel(_build_dashboard(spark, data_dir), "rejected_detail")


def delivery_failed_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count failed deliveries per legal entity."""
    return compute_panel(_build_dashboard(spark, data_dir), "delivery_failed_count")


def delivery_failed_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return failed deliveries with their latest response, newest message first."""
    return compute_panel(_build_dashboard(spark, data_dir), "delivery_failed_detail")


def payment_aging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each legal entity's e-invoices into three aging buckets."""
    return compute_panel(_build_dashboard(spark, data_dir), "payment_aging")


def late_payment_flat_penalty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each e-invoice's aging bucket, days late and penalty at a flat annual rate."""
    return compute_panel(_build_dashboard(spark, data_dir), "late_payment_flat_penalty")


def late_payment_daily_interest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute interest owed on each late invoice, using the effective rate for each overdue day."""
    return compute_panel(
        _build_dashboard(spark, data_dir), "late_payment_daily_interest"
    )


def ledger_invoice_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ledger invoices and credit notes with vendor, purchase order, owner and sync state."""
    return compute_panel(_build_dashboard(spark, data_dir), "ledger_invoice_log")


def tagged_vendor_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each company's vendors tagged as having an inactive ABN or as being on the network."""
    return compute_panel(_build_dashboard(spark, data_dir), "tagged_vendor_count")


def tagged_vendor_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return vendors with an inactive-ABN or network tag, with localized tag and country names."""
    return compute_panel(_build_dashboard(spark, data_dir), "tagged_vendor_detail")


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every panel, and return a summary metric per company and panel."""
    output_dir = new_work_folder_path(spark, "dashboard")
    return summarize_panels(
        refresh_dashboard(_build_dashboard(spark, data_dir), output_dir)
    )


def message_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return invoice envelopes sent by active vendors during the financial year, in local time."""
    tables = Tables(spark, data_dir)
    active_abns = tables.partners.filter("active").select("sanitized_vat")
    report_filter = replace(
        FINANCIAL_YEAR, vendor_abns=active_abns, document_types=["Invoice"]
    )
    filtered_messages = selection.filter_messages(
        tables.messages, report_filter, local_window=True, by_envelope_type=True
    )
    return filtered_messages.select(
        col("id").alias("message_id"),
        "legal_entity_id",
        "sender_abn",
        "type_",
        to_local_time(selection.event_time(), report_filter.time_zone).alias(
            "event_local"
        ),
    )


def ledger_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the year's ledger invoices and credit notes that match an active vendor's name."""
    tables = Tables(spark, data_dir)
    report_filter = replace(
        FINANCIAL_YEAR, vendor_names=tables.partners.filter("active").select("name")
    )
    return selection.filter_ledger(tables.moves, tables.partners, report_filter).select(
        "move_id",
        "company_id",
        "vendor_name",
        "invoice_date",
        "source",
        "document_class",
    )
