"""Escalate stalled contract invoices to the invoice owner's manager."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, when

from duebook.functions.times import days
from duebook.operators.notices import (
    DEFAULT_TEMPLATE,
    NoticeTemplate,
    build_notices,
    build_outbox,
)
from duebook.operators.recipients import (
    NO_ADDRESS,
    QUEUED,
    PeopleTables,
    manager_recipients,
)
from duebook.plans.joins import AllowedValues, filter_by_values

WAITING_STATES = ("reviewing", "waiting_for_1st_approval")
STALLED_AFTER_DAYS = 2

# The voucher column that records an escalation, and the values the ERP expects in it.
MARKER_COLUMN = "custom_10"
NOTE_SENT = "Email sent to manager"
NOTE_NO_ADDRESS = "Manager has no work_email or partner e-mail – skipped"
NOTE_NO_MANAGER = "Owner has no manager – e-mail skipped"


def find_escalation_candidates(
    vouchers: DataFrame, as_of: Column, company_ids: AllowedValues = None
) -> DataFrame:
    """Return unmatched contract invoices pending two or more days at `as_of` and not yet marked."""
    is_matched = col("contract_claim_matched")
    stalled = vouchers.filter(
        col("state").isin(*WAITING_STATES)
        & (col("type_of_match") == "contract")
        & (is_matched.isNull() | ~is_matched)
        & col("invoice_owner").isNotNull()
        & col(MARKER_COLUMN).isNull()
        & (col("next_approver_assigned_date") <= as_of - days(STALLED_AFTER_DAYS))
    )
    return filter_by_values(stalled, "company_id", company_ids)


def escalate(candidates: DataFrame, people: PeopleTables) -> DataFrame:
    """Add the recipient and an `outcome` note to each candidate."""
    outcome = (
        when(col("status") == QUEUED, NOTE_SENT)
        .when(col("status") == NO_ADDRESS, NOTE_NO_ADDRESS)
        .otherwise(NOTE_NO_MANAGER)
    )
    return manager_recipients(candidates, people).withColumn("outcome", outcome)


def build_escalation_outbox(
    escalated: DataFrame,
    contracts: DataFrame,
    template: NoticeTemplate = DEFAULT_TEMPLATE,
) -> DataFrame:
    """Build a notice for each escalated voucher whose manager has an email address."""
    return build_outbox(build_notices(escalated, contracts, "external_ref", template))


def mark_handled(vouchers: DataFrame, escalated: DataFrame) -> DataFrame:
    """Return all vouchers with escalation outcomes written to the marker column.

    Skipped vouchers are marked too, so they are never retried.
    """
    outcomes = escalated.select(col("voucher_id").alias("id"), "outcome")
    # Most vouchers are past approval, so exclude them from the join to avoid shuffling them.
    is_waiting = col("state").isin(*WAITING_STATES).eqNullSafe(True)
    joined = vouchers.filter(is_waiting).join(outcomes, "id", "left")
    marked = joined.withColumn(MARKER_COLUMN, coalesce(MARKER_COLUMN, "outcome")).drop(
        "outcome"
    )
    return vouchers.filter(~is_waiting).unionByName(marked)
