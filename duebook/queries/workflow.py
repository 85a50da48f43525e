"""Reports on the approval workflow: stalled vouchers, notices and data rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from duebook.functions.times import timestamp_literal
from duebook.jobs import workflow
from duebook.operators import escalation, recipients, rules
from duebook.plans.lineage import new_work_folder_path
from duebook.queries.period import AS_OF
from duebook.sources.tables import Tables


def _load_stalled_vouchers(tables: Tables) -> DataFrame:
    return escalation.find_escalation_candidates(
        tables.vouchers, timestamp_literal(AS_OF)
    )


def escalation_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the contract invoices that have been stalled for two days and are not yet handled."""
    stalled_df = _load_stalled_vouchers(Tables(spark, data_dir)).withColumnRenamed(
        "id", "voucher_id"
    )
    return stalled_df.select(
        "voucher_id", "company_id", "invoice_owner", "next_approver_assigned_date"
    )


def escalate_stalled_vouchers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Escalate stalled vouchers, and return each one's manager, email address and updated marker."""
    output_dir = new_work_folder_path(spark, "escalation")
    return workflow.escalate_stalled_vouchers(
        Tables(spark, data_dir), output_dir, AS_OF
    ).read("outcomes")


def notice_outbox(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the notices that escalating the stalled vouchers would queue."""
    tables = Tables(spark, data_dir)
    escalated_df = escalation.escalate(
        _load_stalled_vouchers(tables), workflow.get_people(tables)
    )
    return escalation.build_escalation_outbox(escalated_df, tables.lookup("contract"))


def manager_recipients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the email address of each voucher owner's manager, or the reason it is missing."""
    tables = Tables(spark, data_dir)
    recipients_df = recipients.manager_recipients(
        tables.vouchers, workflow.get_people(tables)
    )
    return recipients_df.select(
        "voucher_id", "status", "manager_id", "recipient_name", "email_to"
    )


def owner_recipients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the email address of each voucher's owner, or the reason it is missing."""
    tables = Tables(spark, data_dir)
    recipients_df = recipients.owner_recipients(
        tables.vouchers, workflow.get_people(tables)
    )
    return recipients_df.select("voucher_id", "status", "recipient_name", "email_to")


def manager_notice_outbox(spark: SparkSession, data_dir: str) -> DataFrame:
    """Queue a missing-claim notice for each voucher owner's manager, or report why it is skipped."""
    output_dir = new_work_folder_path(spark, "manager-notices")
    return workflow.read_notice_results(
        workflow.queue_manager_notices(Tables(spark, data_dir), output_dir)
    )


def owner_notice_outbox(spark: SparkSession, data_dir: str) -> DataFrame:
    """Queue a missing-claim notice for each voucher's owner, or report why it is skipped."""
    output_dir = new_work_folder_path(spark, "owner-notices")
    return workflow.read_notice_results(
        workflow.queue_owner_notices(Tables(spark, data_dir), output_dir)
    )


def manager_chain_recipients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest manager with an email address in each employee's reporting chain."""
    return recipients.resolve_manager_chain_recipients(
        workflow.get_people(Tables(spark, data_dir))
    )


def backfill_order_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill missing voucher order numbers, and return each voucher's resulting values."""
    result = workflow.backfill_order_numbers(
        Tables(spark, data_dir), new_work_folder_path(spark, "backfill")
    )
    return result.read("changes").withColumnRenamed("id", "voucher_id")


def propagate_vendor_field(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy each vendor's class to its purchase orders, and return each order's new value."""
    result = workflow.propagate_vendor_field(
        Tables(spark, data_dir), new_work_folder_path(spark, "orders")
    )
    return result.read("changes").withColumnRenamed("id", "order_id")


def component_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each purchase order for lines with mismatched components."""
    tables = Tables(spark, data_dir)
    return rules.count_component_mismatches(tables.orders, tables.lookup("component"))
