"""Reports on the invoice documents in the landing zone."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from duebook.jobs.invoices import queue_invoice_requests
from duebook.operators import supplier_invoice, tax
from duebook.operators.submission import QUARANTINED
from duebook.plans.lineage import new_work_folder_path
from duebook.sources.tables import Tables

# The account coding that the standard reports apply to every invoice line.
REQUEST_SETTINGS = supplier_invoice.RequestSettings(
    spend_category="SC_046",
    worktags=(
        ("Cost_Center_Reference_ID", "CC_004"),
        ("Organization_Reference_ID", "PD_9003"),
        ("Organization_Reference_ID", "LB_04"),
    ),
)


def _load_validated_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    return tax.validate_documents(Tables(spark, data_dir).files("invoice"))


def _load_enriched_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    return tax.enrich_with_tax(_load_validated_invoices(spark, data_dir))


def invoice_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an error record for each document that cannot be processed."""
    return tax.invoice_quarantine(_load_validated_invoices(spark, data_dir))


def tax_enrich_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's status, customer country, tax percentage and tax code."""
    return tax.select_tax_headers(_load_enriched_invoices(spark, data_dir))


def tax_enrich_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each invoice line with its integer tax percentage and tax code."""
    return tax.tax_enrich_lines(_load_enriched_invoices(spark, data_dir))


def tax_code_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate invoice lines by company, month and tax code."""
    return tax.tax_code_summary(_load_enriched_invoices(spark, data_dir))


def invoice_reshape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each valid document to the nested supplier-invoice format."""
    return supplier_invoice.reshape_invoices(
        _load_enriched_invoices(spark, data_dir), REQUEST_SETTINGS
    )


def invoice_request_xml(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each valid document as a namespaced XML request envelope."""
    reshaped = invoice_reshape(spark, data_dir)
    return supplier_invoice.invoice_request_xml(reshaped, REQUEST_SETTINGS).drop(
        "target_id"
    )


def invoice_submit_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Queue each valid document's request once, and return its action, target and request."""
    files = Tables(spark, data_dir).files("invoice")
    output_dir = new_work_folder_path(spark, "submissions")
    published = queue_invoice_requests(files, output_dir, REQUEST_SETTINGS)
    valid_df = (
        published.read("ledger")
        .filter(col("action") != QUARANTINED)
        .drop("landed_at", "digest")
    )
    return valid_df.join(
        published.read("outbox").select("file_id", "request_xml"), "file_id", "left"
    )
