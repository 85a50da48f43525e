"""Dashboard tiles and lists over received messages.

A list has one row for every receipt and delivery of a message, and a tile counts such rows. The
tiles multiply counts instead of building the rows.

Lists come unsorted. Each carries the ids and the UTC `created_date_time` by which to sort it, since
wall time repeats an hour every autumn.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode_outer, greatest, inline_outer, lit, size

from duebook.functions.text import or_default
from duebook.functions.times import to_local_time
from duebook.operators.selection import Selection, filter_messages, is_type_selected
from duebook.plans.joins import left_join_children
from duebook.plans.keyed import get_latest_per_key

ACCEPTED = "ACCEPTED"
REJECTED = "REJECTED"

DELIVERY_COLUMNS = ("delivered", "deliverydate", "pushed_to_erp", "tries", "erp_tries")
INVOICE_COLUMNS = (
    "invoice_external_id",
    "access_point_received_date",
    "amount_without_tax",
    "tax_amount",
    "total_invoice_amount",
    "currency_code",
    "approved_status",
    "paid_status",
    "erp_date_approved",
    "erp_date_paid",
)
ACCEPTED_COLUMNS = (
    "legal_entity_id",
    "message_id",
    "created_date_time",
    "sender_value",
    "receiver_value",
    "message_state",
    "sender_party_name",
    "document_type",
    *DELIVERY_COLUMNS,
    "invoice_number",
    *INVOICE_COLUMNS,
    "document_id",
)


def filter_by_state(messages: DataFrame, state: str) -> DataFrame:
    """The messages in exactly this state."""
    return messages.filter(col("message_state") == state)


def rename_message_keys(messages: DataFrame) -> DataFrame:
    """Messages with their keys named `message_id` and `invoice_id`."""
    return messages.withColumnsRenamed(
        {"id": "message_id", "attached_invoice_id": "invoice_id"}
    )


def rename_delivery_keys(deliveries: DataFrame) -> DataFrame:
    """Deliveries with their keys named `delivery_id` and `message_id`."""
    return deliveries.withColumnsRenamed(
        {"id": "delivery_id", "document_id": "message_id"}
    )


def rename_invoice_keys(invoices: DataFrame) -> DataFrame:
    """Invoices with their key named `invoice_id`."""
    return invoices.withColumnRenamed("id", "invoice_id")


def rename_attempt_keys(attempts: DataFrame) -> DataFrame:
    """The attempts that name a delivery, with their keys named `attempt_id` and `delivery_id`."""
    named = attempts.withColumnsRenamed(
        {"id": "attempt_id", "id_message_del": "delivery_id"}
    )
    return named.filter(col("delivery_id").isNotNull())


def failed_deliveries(deliveries: DataFrame) -> DataFrame:
    """The keyed deliveries known to have failed. An unknown outcome is no failure."""
    return rename_delivery_keys(deliveries).filter(~col("delivered"))


def get_latest_attempts(attempts: DataFrame) -> DataFrame:
    """Each delivery's last attempt, even where an earlier one has a response and it has none."""
    return get_latest_per_key(
        rename_attempt_keys(attempts), ["delivery_id"], ["attempt_id"]
    )


def _join_invoices(
    messages: DataFrame, invoices: DataFrame, selection: Selection
) -> DataFrame:
    joined = messages.join(rename_invoice_keys(invoices), "invoice_id", "left")
    return joined.filter(is_type_selected("document_type", selection))


def _select_messages(
    messages: DataFrame, selection: Selection, **options: bool
) -> DataFrame:
    """The keyed result of `message_filter`, with the little that most panels need of the receipts.

    Taking that out at once keeps the bulky extracted fields out of the scan and of every shuffle.
    """
    names = col("receipts.sender_party_name")
    return rename_message_keys(
        filter_messages(messages, selection, **options)
    ).withColumns({"party_names": names, "receipt_rows": greatest(size(names), lit(1))})


def _explode_receipts(messages: DataFrame) -> DataFrame:
    return messages.withColumn("sender_party_name", explode_outer("party_names"))


def _select_kpi_messages(
    messages: DataFrame, invoices: DataFrame, selection: Selection
) -> DataFrame:
    # A tile shows nothing of the invoice, so only the few invoices of other types are joined.
    other_types = rename_invoice_keys(invoices).filter(
        ~is_type_selected("document_type", selection)
    )
    return _select_messages(messages, selection).join(
        other_types, "invoice_id", "left_anti"
    )


def _join_deliveries_and_invoices(
    messages: DataFrame,
    deliveries: DataFrame,
    invoices: DataFrame,
    selection: Selection,
) -> DataFrame:
    selected = _select_messages(messages, selection)
    delivered = left_join_children(
        selected, rename_delivery_keys(deliveries), "message_id"
    )
    return _join_invoices(delivered, invoices, selection)


def _aggregate_kpi(messages: DataFrame, rows: Column, name: str) -> DataFrame:
    return messages.groupBy("legal_entity_id").agg(F.sum(rows).alias(name))


def accepted_count(
    messages: DataFrame, invoices: DataFrame, selection: Selection
) -> DataFrame:
    """Accepted messages per legal entity, once per receipt. Deliveries play no part."""
    accepted = _select_kpi_messages(
        filter_by_state(messages, ACCEPTED), invoices, selection
    )
    return _aggregate_kpi(accepted, col("receipt_rows"), "accepted_count")


def rejected_count(
    messages: DataFrame,
    deliveries: DataFrame,
    invoices: DataFrame,
    selection: Selection,
) -> DataFrame:
    """Rejected messages per legal entity, once per receipt and delivery."""
    rejected = _select_kpi_messages(
        filter_by_state(messages, REJECTED), invoices, selection
    )
    per_message = rename_delivery_keys(deliveries).groupBy("message_id").count()
    joined = rejected.join(per_message, "message_id", "left")
    return _aggregate_kpi(
        joined, col("receipt_rows") * or_default("count", 1), "rejected_count"
    )


def delivery_failed_count(
    messages: DataFrame,
    deliveries: DataFrame,
    invoices: DataFrame,
    selection: Selection,
) -> DataFrame:
    """Failed deliveries per legal entity, once per receipt. A later success cancels nothing."""
    selected = _select_kpi_messages(messages, invoices, selection)
    per_message = failed_deliveries(deliveries).groupBy("message_id").count()
    joined = selected.join(per_message, "message_id")
    return _aggregate_kpi(
        joined, col("receipt_rows") * col("count"), "delivery_failed_count"
    )


def message_log(
    messages: DataFrame,
    deliveries: DataFrame,
    invoices: DataFrame,
    selection: Selection,
) -> DataFrame:
    """Messages in any state, with their receipt, delivery and invoice facts."""
    rows = _join_deliveries_and_invoices(messages, deliveries, invoices, selection)
    return rows.select("*", inline_outer("receipts")).select(
        "legal_entity_id",
        "message_id",
        "created_date_time",
        "message_state",
        "sender_party_name",
        "document_type",
        "invoice_number",
        "rejected_reason",
        "extracted_fields",
        *DELIVERY_COLUMNS,
        "sender_value",
        "receiver_value",
        *INVOICE_COLUMNS,
        "document_id",
        "delivery_id",
    )


def accepted_detail(
    messages: DataFrame,
    deliveries: DataFrame,
    invoices: DataFrame,
    selection: Selection,
) -> DataFrame:
    """Accepted messages, with their vendor, delivery, amount and payment facts."""
    rows = _join_deliveries_and_invoices(
        filter_by_state(messages, ACCEPTED), deliveries, invoices, selection
    )
    # Every row has the same state, so setting it here keeps it out of the joins' shuffles.
    accepted = _explode_receipts(rows).withColumn("message_state", lit(ACCEPTED))
    return accepted.select(*ACCEPTED_COLUMNS, "delivery_id")


def rejected_detail(
    messages: DataFrame, deliveries: DataFrame, selection: Selection
) -> DataFrame:
    """Rejected messages with their reason, in local time.

    A rejected message often has no parsed invoice, so the envelope's type is tested instead.
    """
    rejected = _select_messages(
        filter_by_state(messages, REJECTED),
        selection,
        local_window=True,
        by_envelope_type=True,
    )
    rows = left_join_children(rejected, rename_delivery_keys(deliveries), "message_id")
    return _explode_receipts(rows).select(
        "legal_entity_id",
        "message_id",
        to_local_time("created_date_time", selection.time_zone).alias("created_local"),
        "sender_value",
        "receiver_value",
        "sender_party_name",
        "message_state",
        "rejected_reason",
        "pushed_to_erp",
        "created_date_time",
        "delivery_id",
    )


def delivery_failed_detail(
    messages: DataFrame,
    deliveries: DataFrame,
    attempts: DataFrame,
    invoices: DataFrame,
    selection: Selection,
) -> DataFrame:
    """Failed deliveries with the last response that each got, in local time."""
    selected = _select_messages(messages, selection, local_window=True)
    failures = selected.join(failed_deliveries(deliveries), "message_id")
    answered = _join_invoices(failures, invoices, selection).join(
        get_latest_attempts(attempts), "delivery_id", "left"
    )
    zone = selection.time_zone
    return _explode_receipts(answered).select(
        "legal_entity_id",
        "message_id",
        "delivery_id",
        to_local_time("created_date_time", zone).alias("created_local"),
        "sender_party_name",
        "invoice_number",
        "response",
        "delivered",
        "document_type",
        to_local_time("deliverydate", zone).alias("delivery_local"),
        "pushed_to_erp",
        "tries",
        "erp_tries",
        "sender_value",
        "receiver_value",
        to_local_time("updated_date_time", zone).alias("last_attempt_local"),
        "processed",
        "created_date_time",
    )
