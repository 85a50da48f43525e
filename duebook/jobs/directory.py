"""Jobs that sync application users with the user directory."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from duebook.operators import directory
from duebook.operators.directory import FIELD_MAP, Directory
from duebook.plans.lineage import materialize
from duebook.sources.outputs import Output, Version
from duebook.sources.tables import Tables


def get_directory(tables: Tables) -> Directory:
    """Build the directory snapshot from the input tables."""
    return Directory(tables.identities("entry"), tables.lookup("ldap_config"))


def reconcile_users(
    users: DataFrame,
    snapshot: Directory,
    out: str,
    field_map: Mapping[str, str] = FIELD_MAP,
) -> Version:
    """Publish the `results` for the checked users, and all `users` with their sync status."""
    results = directory.reconcile_directory(users, snapshot, field_map)
    with Output(users.sparkSession, out).new_version() as version:
        version.write("results", results)
        version.write(
            "users",
            directory.apply_reconciliation_results(users, version.read("results")),
        )
    return version


def archive_orphans(
    users: DataFrame, partners: DataFrame, snapshot: Directory, out: str
) -> Version:
    """Deactivate users who are no longer in the directory.

    Tables: `users`, `partners` and `archived_logins`.
    """
    orphans = directory.find_orphans(users, snapshot).select(
        "id", "login", "partner_id"
    )
    orphans = materialize(orphans)
    return Output(users.sparkSession, out).publish(
        users=directory.archive_users(users, orphans),
        partners=directory.archive_contacts(partners, orphans),
        archived_logins=orphans.select("id", "login"),
    )
