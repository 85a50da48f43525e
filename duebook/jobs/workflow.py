"""Approval workflow jobs: escalations, notices and backfills. Notices are queued, not sent."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from duebook.functions.times import timestamp_literal
from duebook.operators import escalation, rules
from duebook.operators.notices import DEFAULT_TEMPLATE, NoticeTemplate, build_notices
from duebook.operators.recipients import (
    QUEUED,
    PeopleTables,
    manager_recipients,
    owner_recipients,
)
from duebook.plans.joins import AllowedValues
from duebook.plans.lineage import materialize
from duebook.sources.outputs import Output, Version
from duebook.sources.tables import Tables


def get_people(tables: Tables) -> PeopleTables:
    """Return the user, employee and partner tables."""
    return PeopleTables(
        tables.identities("user"), tables.identities("employee"), tables.partners
    )


def escalate_stalled_vouchers(
    tables: Tables,
    out: str,
    as_of: date | datetime,
    companies: AllowedValues = None,
    template: NoticeTemplate = DEFAULT_TEMPLATE,
    vouchers: DataFrame | None = None,
) -> Version:
    """Escalate the vouchers that were stalled at `as_of`.

    Publishes `outcomes`, `outbox` and the marked `vouchers`. Pass the marked vouchers to the next
    run as `vouchers`, in place of the stored table, to avoid escalating a voucher twice.
    """
    vouchers = tables.vouchers if vouchers is None else vouchers
    candidates = escalation.find_escalation_candidates(
        vouchers, timestamp_literal(as_of), companies
    )
    escalated = materialize(escalation.escalate(candidates, get_people(tables)))
    marker = col("outcome").alias(escalation.MARKER_COLUMN)
    return Output(tables.spark, out).publish(
        outcomes=escalated.select("voucher_id", "manager_id", "email_to", marker),
        outbox=escalation.build_escalation_outbox(
            escalated, tables.lookup("contract"), template
        ),
        vouchers=escalation.mark_handled(vouchers, escalated),
    )


def _publish_notices(notices: DataFrame, out: str) -> Version:
    is_queued = col("status") == QUEUED
    return Output(notices.sparkSession, out).publish(
        outbox=notices.filter(is_queued),
        skipped=notices.filter(~is_queued).select("voucher_id", "status"),
    )


def queue_manager_notices(
    tables: Tables, out: str, template: NoticeTemplate = DEFAULT_TEMPLATE
) -> Version:
    """Publish an `outbox` of notices to voucher owners' managers, and the `skipped` vouchers."""
    recipients = manager_recipients(tables.vouchers, get_people(tables))
    notices = build_notices(recipients, tables.lookup("contract"), "name", template)
    return _publish_notices(notices, out)


def queue_owner_notices(
    tables: Tables, out: str, template: NoticeTemplate = DEFAULT_TEMPLATE
) -> Version:
    """Publish an `outbox` of notices to voucher owners, and the `skipped` vouchers."""
    recipients = owner_recipients(tables.vouchers, get_people(tables))
    notices = build_notices(
        recipients, tables.lookup("contract"), "external_ref", template
    )
    return _publish_notices(notices, out)


def read_notice_results(version: Version) -> DataFrame:
    """Read a notice job's output as one row per voucher, with its notice or its skip reason."""
    return version.read("outbox").unionByName(
        version.read("skipped"), allowMissingColumns=True
    )


def _publish_update(
    updated: DataFrame, table_name: str, audit_columns: list[str], out: str
) -> Version:
    tables = {
        table_name: updated.drop("changed"),
        "changes": updated.select("id", *audit_columns, "changed"),
    }
    return Output(updated.sparkSession, out).publish(**tables)


def backfill_order_numbers(tables: Tables, out: str) -> Version:
    """Publish the backfilled `vouchers`, and `changes` with the rule's result for each voucher."""
    updated = rules.backfill_order_number(tables.vouchers)
    return _publish_update(updated, "vouchers", ["order_number", "type_of_match"], out)


def propagate_vendor_field(
    tables: Tables, out: str, column: str = "custom_1"
) -> Version:
    """Publish `purchase_orders` with their vendor's field, and `changes` with each new value."""
    updated = rules.propagate_vendor_field(tables.orders, tables.partners, column)
    return _publish_update(updated, "purchase_orders", ["partner_id", column], out)
