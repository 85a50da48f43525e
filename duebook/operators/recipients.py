"""Resolve an invoice notice's recipient: the owner, their manager, or a higher-level manager.

Email addresses are resolved once per person and then attached to the vouchers in a single join.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, nvl2, struct, when

from duebook.functions.text import or_default, strip_to_null
from duebook.plans.ancestors import find_nearest_marked_ancestor
from duebook.plans.lineage import materialize

# Notice statuses: either queued, or the reason the notice cannot be sent.
QUEUED = "queued"
NO_OWNER = "no_owner"
NO_MANAGER = "no_manager"
NO_PARTNER = "no_partner"
NO_ADDRESS = "no_address"


class PeopleTables(NamedTuple):
    """Application users, employees, and the partners that hold their contact details."""

    users: DataFrame
    employees: DataFrame
    partners: DataFrame


def _select_contacts(people: PeopleTables) -> DataFrame:
    return people.partners.select(
        col("id").alias("partner_id"),
        struct(strip_to_null("email").alias("email")).alias("contact"),
    )


def resolve_employee_addresses(people: PeopleTables) -> DataFrame:
    """Return each employee's `id`, `parent_id`, `name` and `email_to` (null if there is none).

    The work email takes precedence. Employees with a user account fall back only to that user's
    partner; all others fall back to their own partner.
    """
    accounts = people.users.select(
        col("id").alias("user_id"), col("partner_id").alias("user_partner_id")
    )
    partner_id = nvl2("user_id", "user_partner_id", "partner_id")
    email = coalesce(strip_to_null("work_email"), "contact.email")
    return (
        people.employees.join(accounts, "user_id", "left")
        .withColumn("partner_id", partner_id)
        .join(_select_contacts(people), "partner_id", "left")
        .select("id", "parent_id", "name", email.alias("email_to"))
    )


def with_manager_id(users: DataFrame, employees: DataFrame) -> DataFrame:
    """Add `manager_id` from each user's employee record. The referenced manager may not exist."""
    manager_lookup = employees.select(
        col("id").alias("employee_id"), col("parent_id").alias("manager_id")
    )
    return users.join(manager_lookup, "employee_id", "left")


def _join_recipients(vouchers: DataFrame, recipients_by_owner: DataFrame) -> DataFrame:
    joined = vouchers.withColumnRenamed("id", "voucher_id").join(
        recipients_by_owner, "invoice_owner", "left"
    )
    return joined.withColumn("status", or_default("status", NO_OWNER))


def manager_recipients(vouchers: DataFrame, people: PeopleTables) -> DataFrame:
    """Add `status` and the owner's manager (`manager_id`, `recipient_name`, `email_to`)."""
    managers = resolve_employee_addresses(people).select(
        col("id").alias("manager_id"), struct("id", "name", "email_to").alias("manager")
    )
    status = (
        when(col("manager").isNull(), NO_MANAGER)
        .when(col("manager.email_to").isNull(), NO_ADDRESS)
        .otherwise(QUEUED)
    )
    recipients_by_owner = (
        with_manager_id(people.users, people.employees)
        .join(managers, "manager_id", "left")
        .select(
            col("id").alias("invoice_owner"),
            status.alias("status"),
            col("manager.id").alias("manager_id"),
            col("manager.name").alias("recipient_name"),
            "manager.email_to",
        )
    )
    return _join_recipients(vouchers, recipients_by_owner)


def owner_recipients(vouchers: DataFrame, people: PeopleTables) -> DataFrame:
    """Add `status` and the owner's `recipient_name` and `email_to` to each voucher."""
    status = (
        when(col("contact").isNull(), NO_PARTNER)
        .when(col("contact.email").isNull(), NO_ADDRESS)
        .otherwise(QUEUED)
    )
    recipients_by_owner = people.users.join(
        _select_contacts(people), "partner_id", "left"
    ).select(
        col("id").alias("invoice_owner"),
        status.alias("status"),
        col("name").alias("recipient_name"),
        col("contact.email").alias("email_to"),
    )
    return _join_recipients(vouchers, recipients_by_owner)


def resolve_manager_chain_recipients(people: PeopleTables) -> DataFrame:
    """Find each employee's nearest manager in the reporting chain who has an email address.

    Chains may have any depth and may contain cycles. An employee is never their own recipient.
    """
    employees = materialize(resolve_employee_addresses(people).drop("name"))
    nearest_with_email = find_nearest_marked_ancestor(
        employees.withColumn("marked", col("email_to").isNotNull())
    )
    addresses = employees.select(col("id").alias("target_id"), "email_to")
    recipients_by_parent = nearest_with_email.join(
        addresses, "target_id"
    ).withColumnRenamed("id", "parent_id")

    is_not_self = col("target_id") != col("id")
    return (
        employees.select("id", "parent_id")
        .join(recipients_by_parent, "parent_id", "left")
        .select(
            col("id").alias("employee_id"),
            when(is_not_self, col("target_id")).alias("manager_id"),
            when(is_not_self, col("distance") + 1).cast("int").alias("hops"),
            when(is_not_self, col("email_to")).alias("email_to"),
        )
    )
