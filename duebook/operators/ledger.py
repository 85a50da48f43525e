"""Ledger reports: the invoice log and reconciliation against received messages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, min_by, when

from duebook.functions.text import or_default
from duebook.operators.messages import (
    ACCEPTED,
    filter_by_state,
    rename_delivery_keys,
    rename_invoice_keys,
    rename_message_keys,
)
from duebook.operators.selection import Selection, filter_ledger


def with_lookup_name(
    df: DataFrame, join_key: str, lookup_df: DataFrame, alias: str
) -> DataFrame:
    """Left join `lookup_df` on `join_key` = `id` and add its `name` as `alias` (null if unmatched)."""
    return df.join(
        lookup_df.select(col("id").alias(join_key), col("name").alias(alias)),
        join_key,
        "left",
    )


def select_voucher_attributes(vouchers: DataFrame) -> DataFrame:
    """Select and rename the voucher columns that ledger reports join to moves."""
    return vouchers.select(
        col("id").alias("voucher_id"),
        col("order_number_id").alias("order_id"),
        col("create_date").alias("received_at"),
        col("payment_date").alias("due_date"),
    )


def ledger_invoice_log(
    moves: DataFrame,
    partners: DataFrame,
    vouchers: DataFrame,
    orders: DataFrame,
    users: DataFrame,
    currencies: DataFrame,
    selection: Selection,
) -> DataFrame:
    """List invoices and credit notes in any state with vendor, purchase order, owner and sync state."""
    # Join orders to the narrow voucher rows first to avoid an extra shuffle of the moves.
    voucher_attributes = with_lookup_name(
        select_voucher_attributes(vouchers), "order_id", orders, "po_number"
    )
    invoice_log = filter_ledger(moves, partners, selection).join(
        voucher_attributes, "voucher_id", "left"
    )
    invoice_log = with_lookup_name(invoice_log, "invoice_owner", users, "owner_name")
    return with_lookup_name(invoice_log, "currency_id", currencies, "currency").select(
        "company_id",
        "move_id",
        "voucher_document_id",
        "source",
        "ref",
        "invoice_date",
        "due_date",
        "vendor_name",
        "vendor_abn",
        "amount_total",
        "currency",
        "po_number",
        "owner_name",
        "document_class",
        "state",
        "payment_state",
        "external_payment_date",
        "erp_state",
        "erp_response",
        "received_at",
        col("create_date").alias("processed_at"),
    )


def message_ledger_reconcile(
    messages: DataFrame, deliveries: DataFrame, invoices: DataFrame, moves: DataFrame
) -> DataFrame:
    """Reconcile documents pushed to the ERP with ledger entries.

    `status` reports whether each document is missing, duplicated, mismatched in amount or matched.
    Both sides are aggregated to one row per document before the join, so a document id duplicated
    on both sides cannot cause join fan-out.
    """
    pushed_message_ids = (
        rename_delivery_keys(deliveries)
        .filter("pushed_to_erp")
        .select("message_id")
        .distinct()
    )
    message_totals = (
        rename_message_keys(filter_by_state(messages, ACCEPTED))
        .filter(col("document_id").isNotNull())
        .join(pushed_message_ids, "message_id", "left_semi")
        .join(rename_invoice_keys(invoices), "invoice_id", "left")
        .groupBy("document_id")
        .agg(
            count("*").alias("message_count"),
            F.abs(min_by("total_invoice_amount", "message_id")).alias("invoice_total"),
        )
    )
    ledger_totals = (
        moves.filter(
            (col("invoice_type_e_invoice") == "e-invoice")
            & ~col("state").eqNullSafe("cancel")
            & col("voucher_document_id").isNotNull()
        )
        .groupBy(col("voucher_document_id").alias("document_id"))
        .agg(
            count("*").alias("move_count"), F.sum("amount_total").alias("ledger_total")
        )
    )
    status = (
        when(col("move_count").isNull(), "not_in_ledger")
        .when(col("message_count").isNull(), "no_message")
        .when(col("move_count") > 1, "posted_repeatedly")
        .when(col("invoice_total") == col("ledger_total"), "matched")
        .when(col("invoice_total") != col("ledger_total"), "amount_differs")
        .otherwise("amount_unknown")
    )
    return message_totals.join(ledger_totals, "document_id", "full").select(
        "document_id",
        or_default("message_count", 0).alias("message_count"),
        or_default("move_count", 0).alias("move_count"),
        "invoice_total",
        "ledger_total",
        status.alias("status"),
    )
