"""Build email notices for invoices that could not be matched to a contract claim."""

from __future__ import annotations

from dataclasses import dataclass
from string import Formatter

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, concat_ws, format_number, lit, when

from duebook.functions.text import escape_html, null_if_empty, or_default
from duebook.operators.recipients import QUEUED

MISSING_LABEL = "N/A"


@dataclass(frozen=True)
class NoticeTemplate:
    """Subject and HTML body templates for a notice.

    Both support the placeholders {recipient}, {invoice}, {amount}, {contract}, {document} and
    {link}. The link is `link_prefix` followed by the voucher id.
    """

    link_prefix: str = "https://payables.example/vouchers/"
    subject: str = "Invoice {invoice} is waiting for a contract claim"
    body_html: str = (
        "<p>Hello {recipient},</p>"
        "<p>Invoice <b>{invoice}</b> for <b>{amount}</b> cannot be approved yet, because contract"
        " <b>{contract}</b> has no claim that matches it. Please raise one, so that the supplier"
        " is paid on time.</p>"
        '<p><a href="{link}">View document {document}</a></p>'
    )


DEFAULT_TEMPLATE = NoticeTemplate()


def _render_template(template: str, values: dict[str, Column]) -> Column:
    """Substitute `values` into the template's placeholders. Nulls render as empty strings."""
    parts = []
    for literal, placeholder, _, _ in Formatter().parse(template):
        parts.append(lit(literal))
        if placeholder is not None:
            parts.append(values[placeholder])
    return concat_ws("", *parts)


def build_notices(
    recipients: DataFrame,
    contracts: DataFrame,
    contract_label: str,
    template: NoticeTemplate = DEFAULT_TEMPLATE,
) -> DataFrame:
    """Return one row per voucher in `recipients` with its status and, if 'queued', its notice.

    `contract_label` is the column of `contracts` used as the contract's display name.
    """
    labels = contracts.select(
        col("id").alias("contract_id"), col(contract_label).alias("contract")
    )
    values = {
        "recipient": col("recipient_name"),
        "invoice": col("display_name"),
        "amount": format_number(or_default("total_amount_incl_vat", 0), 2),
        "contract": or_default(null_if_empty("contract"), MISSING_LABEL),
        "document": or_default(null_if_empty("document_id"), MISSING_LABEL),
        "link": concat(lit(template.link_prefix), col("voucher_id").cast("string")),
    }
    notice_columns = {
        "email_to": col("email_to"),
        "recipient_name": values["recipient"],
        "amount_text": values["amount"],
        "contract_label": values["contract"],
        "document_label": values["document"],
        "subject": _render_template(template.subject, values),
        "body_html": _render_template(
            template.body_html, {k: escape_html(v) for k, v in values.items()}
        ),
    }
    is_queued = col("status") == QUEUED
    return recipients.join(labels, "contract_id", "left").select(
        "voucher_id",
        "status",
        *(when(is_queued, expr).alias(name) for name, expr in notice_columns.items()),
    )


def build_outbox(notices: DataFrame) -> DataFrame:
    """Return the queued notices with only the columns needed to send them."""
    queued = notices.filter(col("status") == QUEUED)
    return queued.select("voucher_id", "email_to", "subject", "body_html")
