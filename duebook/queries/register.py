"""Reports on the ingested business register and the network's participant directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from duebook.jobs.register import export_register, merge_register, publish_register_csv
from duebook.operators import participants, register, vendors
from duebook.plans.lineage import new_work_folder_path
from duebook.sources import csv_files, register_xml, register_zip
from duebook.sources.tables import Tables

# The register feed folder that holds the full load. All other files are incremental updates.
BULK_FOLDER = "bulk/"


def _load_register_files(
    spark: SparkSession, data_dir: str
) -> register_xml.RegisterFiles:
    return register_xml.from_table(Tables(spark, data_dir).files("register"))


def _load_current_businesses(spark: SparkSession, data_dir: str) -> DataFrame:
    return register.build_current_register(registry_flatten(spark, data_dir))


def registry_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each well-formed register record into a row."""
    return register.select_valid_records(
        register.parse_records(_load_register_files(spark, data_dir).pieces)
    )


def register_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid and malformed records per register file, and flag unreadable files."""
    files_df, fragments_df = _load_register_files(spark, data_dir)
    return register.file_report(register.parse_records(fragments_df), files_df)


def csv_export_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each ingested register file as CSV and return the export report."""
    output_dir = new_work_folder_path(spark, "register-csv")
    return (
        export_register(_load_register_files(spark, data_dir), output_dir)
        .read("report")
        .drop("version")
    )


def register_csv_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each register file as one CSV file named after it, and read the output back."""
    output_dir = new_work_folder_path(spark, "register-files")
    csv_dir = publish_register_csv(
        _load_register_files(spark, data_dir), output_dir
    ).path("csv")
    return csv_files.read_records(spark, csv_dir).withColumnRenamed(
        "name", "output_name"
    )


def registry_zip_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract five fields from each register record in the ingested ZIP archives."""
    archives_df = Tables(spark, data_dir).files("register_zip")
    return register_zip.get_valid_records(register_zip.from_table(archives_df))


def register_current_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the bulk load, merge the update files into it, and return one row per business."""
    feed_df = Tables(spark, data_dir).files("register")
    output_dir = new_work_folder_path(spark, "register")
    is_bulk = col("path").startswith(BULK_FOLDER)
    merge_register(register_xml.from_table(feed_df.filter(is_bulk)), output_dir)
    return merge_register(
        register_xml.from_table(feed_df.filter(~is_bulk)), output_dir
    ).read("businesses")


def participant_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract every participant with an ABN from the crawled directory pages."""
    return participants.participant_flatten(
        Tables(spark, data_dir).files("participant")
    )


def network_adoption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of active businesses on the network, by state and entity type."""
    participants_df = participant_flatten(spark, data_dir)
    return register.network_adoption(
        _load_current_businesses(spark, data_dir), participants_df
    )


def vendor_tag_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard tags to add to or remove from each vendor."""
    tables = Tables(spark, data_dir)
    participants_df = participant_flatten(spark, data_dir)
    return vendors.compute_vendor_tag_actions(
        tables.partners,
        tables.lookup("tag"),
        _load_current_businesses(spark, data_dir),
        participants_df,
    )


def inactive_sender_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report on invoices accepted from senders whose ABN had already been cancelled."""
    tables = Tables(spark, data_dir)
    return register.inactive_sender_exposure(
        tables.messages, tables.invoices, _load_current_businesses(spark, data_dir)
    )
