"""Reconcile application users against a snapshot of the LDAP directory.

Only directories whose snapshot is marked complete are processed, so a failed export never causes
users to be treated as orphaned. Distinguished names (DNs) are compared case-insensitively.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_remove,
    coalesce,
    col,
    concat_ws,
    lit,
    lower,
    map_filter,
    min_by,
    size,
    sort_array,
    struct,
    transform,
    try_element_at,
    try_variant_get,
    upper,
    when,
)
from pyspark.sql.types import ArrayType

from duebook.functions import variants as V
from duebook.operators.escalation import WAITING_STATES
from duebook.operators.recipients import with_manager_id
from duebook.plans.joins import join_aggregated

# Maps each user field to the LDAP attribute it must match.
FIELD_MAP = {"login": "uid", "name": "cn"}

_ENTRY_KEY = ["ldap_config_id", "folded_dn"]


class Directory(NamedTuple):
    """An LDAP snapshot: its entries and the configuration of each directory it covers."""

    entries: DataFrame
    configs: DataFrame


def _casefold_dn(dn: Column | str) -> Column:
    # Uppercase first so that letters with two lowercase forms, such as sigma, compare equal.
    return lower(upper(dn))


def _select_complete_configs(directory: Directory) -> DataFrame:
    return directory.configs.filter("snapshot_complete").select(
        col("id").alias("ldap_config_id"), "deactivate_attribute"
    )


def _select_users_to_reconcile(users: DataFrame, directory: Directory) -> DataFrame:
    ldap_users = users.filter(col("ldap_dn") != "").withColumn(
        "folded_dn", _casefold_dn("ldap_dn")
    )
    return ldap_users.join(_select_complete_configs(directory), "ldap_config_id")


def _with_entry_key(directory: Directory) -> DataFrame:
    return directory.entries.withColumn("folded_dn", _casefold_dn("ldap_dn"))


def _to_sorted_set(values: Column) -> Column:
    return sort_array(array_distinct(array_compact(coalesce(values, array()))))


def _normalize_group_dns(dns_col: str) -> Column:
    return _to_sorted_set(transform(array_remove(dns_col, ""), _casefold_dn))


def _user_values(users: DataFrame, field: str) -> Column:
    is_array = isinstance(users.schema[field].dataType, ArrayType)
    return _to_sorted_set(
        (col(field) if is_array else array(field)).cast("array<string>")
    )


def _attribute_values(name: str) -> Column:
    array_value, scalar_value = (
        V.get_fields("document", V.path(), [name], data_type)[name]
        for data_type in ("array<string>", "string")
    )
    return coalesce(array_value, array(scalar_value))


def _project_and_deduplicate_entries(
    directory: Directory, attributes: Iterable[str]
) -> DataFrame:
    """Return the lowest-id `entry` per key, projected to the compared fields before the shuffle.

    `entry.flags` holds the boolean-valued attributes, one of which may mark the user as disabled.
    """
    attribute_map = try_variant_get("document", V.path(), "map<string, string>")
    entry_struct = struct(
        "group_dns",
        map_filter(
            attribute_map, lambda _, value: upper(value).isin("TRUE", "FALSE")
        ).alias("flags"),
        array(*map(_attribute_values, attributes))
        .cast("array<array<string>>")
        .alias("values"),
    )
    parsed = V.parse_documents(
        _with_entry_key(directory), "attributes", exact_numbers=False
    )
    entries = V.with_values(parsed, entry=entry_struct)
    return entries.groupBy(*_ENTRY_KEY).agg(min_by("entry", "id").alias("entry"))


def _discrepancy(
    field: str,
    user_value: Column,
    directory_value: Column,
    is_mismatch: Column | None = None,
) -> Column:
    discrepancy = struct(
        lit(field).alias("field"),
        user_value.alias("user_value"),
        directory_value.alias("directory_value"),
    )
    return when(
        user_value != directory_value if is_mismatch is None else is_mismatch,
        discrepancy,
    )


def reconcile_directory(
    users: DataFrame, directory: Directory, field_map: Mapping[str, str] = FIELD_MAP
) -> DataFrame:
    """Return each reconciled user's `status` and `discrepancies`, with the values from both sides.

    Groups and mapped fields are compared as sets. Duplicate entries are resolved by keeping the
    one with the lowest id.
    """
    unknown_fields = sorted(set(field_map) - set(users.columns))
    if unknown_fields:
        raise ValueError(
            f"The field map names unknown user fields: {', '.join(unknown_fields)}"
        )

    entries = _project_and_deduplicate_entries(directory, field_map.values())
    joined = join_aggregated(
        _select_users_to_reconcile(users, directory), entries, _ENTRY_KEY, "left"
    )

    # The directory stores "disabled" rather than "active", so equal flags indicate a mismatch.
    active = when(col("active"), "TRUE").otherwise("FALSE")
    disabled = try_element_at("entry.flags", "deactivate_attribute")
    disabled_setting = concat_ws("=", "deactivate_attribute", disabled)
    checks = array(
        _discrepancy(
            "active", array(active), array(disabled_setting), upper(disabled) == active
        ),
        _discrepancy(
            "groups",
            _normalize_group_dns("group_dns"),
            _normalize_group_dns("entry.group_dns"),
        ),
        *(
            _discrepancy(
                field,
                _user_values(users, field),
                _to_sorted_set(col("entry.values")[index]),
            )
            for index, field in enumerate(field_map)
        ),
    )
    has_entry = col("entry").isNotNull()
    compared = joined.withColumn(
        "discrepancies", when(has_entry, array_compact(checks)).otherwise(array())
    )
    status = when(has_entry & (size("discrepancies") == 0), "success").otherwise(
        "failed"
    )
    return compared.select(
        col("id").alias("user_id"),
        has_entry.alias("found"),
        status.alias("status"),
        "discrepancies",
    )


def apply_reconciliation_results(users: DataFrame, results: DataFrame) -> DataFrame:
    """Set `sync_status` and `sync_discrepancies`. Users with no result keep their current values."""
    joined = users.join(
        results.select(col("user_id").alias("id"), struct("*").alias("result")),
        "id",
        "left",
    )
    for name in ("status", "discrepancies"):
        sync_col = f"sync_{name}"
        previous_value = col(sync_col) if sync_col in users.columns else lit(None)
        joined = joined.withColumn(sync_col, coalesce(f"result.{name}", previous_value))
    return joined.drop("result")


def find_orphans(users: DataFrame, directory: Directory) -> DataFrame:
    """Return the users in scope for reconciliation who have no entry in their directory."""
    entry_keys = _with_entry_key(directory).select(*_ENTRY_KEY).distinct()
    orphans = join_aggregated(
        _select_users_to_reconcile(users, directory),
        entry_keys,
        _ENTRY_KEY,
        "left_anti",
    )
    return orphans.select(*users.columns)


def archive_users(users: DataFrame, orphans: DataFrame) -> DataFrame:
    """Return all users with an `orphaned` flag. Orphans become inactive local users with no DN."""
    is_orphaned = col("orphaned")
    orphan_flags = orphans.select("id", lit(True).alias("orphaned"))
    flagged = users.drop("orphaned").join(orphan_flags, "id", "left")
    return flagged.fillna({"orphaned": False}).withColumns(
        {
            "active": col("active") & ~is_orphaned,
            "user_source": when(is_orphaned, "local").otherwise(col("user_source")),
            "ldap_dn": when(~is_orphaned, col("ldap_dn")),
        }
    )


def archive_contacts(partners: DataFrame, orphans: DataFrame) -> DataFrame:
    """Return all partners, deactivating those linked to an orphan even if another user shares them."""
    orphan_contacts = orphans.select(
        col("partner_id").alias("id"), lit(True).alias("orphaned")
    )
    return (
        partners.join(orphan_contacts.distinct(), "id", "left")
        .withColumn("active", col("active") & col("orphaned").isNull())
        .select(*partners.columns)
    )


def orphan_owner_vouchers(
    vouchers: DataFrame, users: DataFrame, employees: DataFrame, orphans: DataFrame
) -> DataFrame:
    """Return pending vouchers owned by an orphan, with the manager's user as new owner if eligible."""
    eligible_users = users.filter("active").join(orphans, "id", "left_anti")
    eligible_managers = join_aggregated(
        employees.select(
            col("id").alias("manager_id"), col("user_id").alias("new_owner_id")
        ),
        eligible_users.select(col("id").alias("new_owner_id")),
        "new_owner_id",
    )
    reassignments = (
        with_manager_id(orphans, employees)
        .join(eligible_managers, "manager_id", "left")
        .select(
            col("id").alias("owner_id"),
            col("login").alias("owner_login"),
            "new_owner_id",
        )
    )
    return (
        vouchers.filter(col("state").isin(*WAITING_STATES))
        .withColumnsRenamed({"id": "voucher_id", "invoice_owner": "owner_id"})
        .join(reassignments, "owner_id")
        .select(
            "voucher_id",
            "company_id",
            "owner_id",
            "owner_login",
            "new_owner_id",
            "total_amount_incl_vat",
        )
    )
