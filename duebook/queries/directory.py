"""Reports that reconcile application users with the user directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from duebook.jobs.directory import archive_orphans, get_directory, reconcile_users
from duebook.operators import directory
from duebook.plans.lineage import materialize, new_work_folder_path
from duebook.sources.tables import Tables


def directory_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile users with the directory, and return each user's status and mismatched fields."""
    tables = Tables(spark, data_dir)
    output_dir = new_work_folder_path(spark, "user-sync")
    results = reconcile_users(
        tables.identities("user"), get_directory(tables), output_dir
    ).read("results")
    return results.withColumn("discrepancies", col("discrepancies.field"))


def directory_archive_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deactivate users no longer in the directory, and return the resulting state of all users."""
    tables = Tables(spark, data_dir)
    output_dir = new_work_folder_path(spark, "user-archive")
    published = archive_orphans(
        tables.identities("user"), tables.partners, get_directory(tables), output_dir
    )
    partners = (
        published.read("partners")
        .select("id", "active")
        .toDF("partner_id", "partner_active")
    )
    users = published.read("users").withColumnRenamed("id", "user_id")
    return users.join(partners, "partner_id", "left").select(
        "user_id",
        "login",
        "orphaned",
        "active",
        "user_source",
        "ldap_dn",
        *partners.columns,
    )


def orphan_owner_vouchers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pending vouchers owned by orphaned users, with a manager to reassign them to."""
    tables = Tables(spark, data_dir)
    users = tables.identities("user")
    employees = tables.identities("employee")
    orphans = materialize(directory.find_orphans(users, get_directory(tables)))
    return directory.orphan_owner_vouchers(tables.vouchers, users, employees, orphans)
