"""Jobs that export business register XML and ZIP files to CSV and maintain the current table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, floor, lit

from duebook.operators import register
from duebook.plans.lineage import materialize
from duebook.sources import csv_files, partitioned_csv, register_zip
from duebook.sources.folders import FileIdRule, hash_of_path
from duebook.sources.formats import CSV
from duebook.sources.outputs import Output, TableWriteSpec, Version
from duebook.sources.register_xml import RegisterFiles

# Number of source positions per CSV part file, so that a large source is split across tasks.
POSITIONS_PER_PART = 100_000


def export_register(source: RegisterFiles, out: str) -> Version:
    """Publish register files as CSV, partitioned by source file.

    Tables: `records` (CSV, a folder per `file_id`), `damaged` (malformed records) and `report`. The
    report covers every file exported so far and names the `version` that holds its CSV, so a rerun
    replaces the output of the files it reads and preserves the output of all others.
    """
    files = source.files
    parsed = materialize(register.parse_records(source.pieces))
    with Output(files.sparkSession, out).new_version() as version:
        report = register.file_report(parsed, files).withColumn(
            "version", lit(version.name)
        )
        if version.previous:
            retained = version.previous.read("report").join(
                files, "file_id", "left_anti"
            )
            report = report.unionByName(retained)
        version.write_all(
            damaged=register.select_malformed_records(parsed, files), report=report
        )
        position = col("position")
        layout_columns = {
            "part": floor(position[0] / POSITIONS_PER_PART),
            "place": position,
        }
        records = register.select_valid_records(parsed.withColumns(layout_columns))
        partitioned_csv.write(records, version.path("records"), "file_id")
        version.record_schema("records", records.drop(*layout_columns).schema)
    return version


def publish_register_csv(source: RegisterFiles, out: str) -> Version:
    """Publish the flat folder `csv`, with one file per source, named after it and with a header.

    `report` gives each source's row count, error or name collision, `damaged` holds the malformed
    records, and `contents` lists the folder. A rerun replaces the files of the sources it can read,
    and copies all other files from the previous version.
    """
    files = source.files
    parsed = materialize(register.parse_records(source.pieces))
    with Output(files.sparkSession, out).new_version() as version:
        version.write_all(
            report=register.publication_report(parsed, files),
            damaged=register.select_malformed_records(parsed, files),
        )
        contents = version.read("report").filter("published").drop("published")
        csv_files.write_lines(
            register.build_csv_lines(parsed, contents), version.path("csv")
        )
        if version.previous:
            retained = version.previous.read("contents").join(
                contents, "output_name", "left_anti"
            )
            file_names = retained.select(col("output_name").alias("name"))
            csv_files.copy_files(
                file_names, version.previous.path("csv"), version.path("csv")
            )
            contents = contents.unionByName(retained)
        version.write("contents", contents)
    return version


def decode_register(source: RegisterFiles, out: str) -> Version:
    """Publish register files of mixed encodings as one table of UTF-8 `records`.

    The `report` has each file's `encoding`, and the status 'error' if it could not be decoded.
    `damaged` holds the malformed records.
    """
    files = source.files
    parsed = materialize(register.parse_records(source.pieces))
    return Output(files.sparkSession, out).publish(
        records=register.select_valid_records(parsed),
        damaged=register.select_malformed_records(parsed, files),
        report=register.file_report(parsed, files).join(files.drop("path"), "file_id"),
    )


def read_register_export(spark: SparkSession, out: str) -> DataFrame:
    """Read the records of every exported file from the latest run that processed that file."""
    latest = Output(spark, out).current()
    # Files without an ID cannot be matched across runs, so keep only those from the latest run.
    is_current = col("file_id").isNotNull() | (col("version") == latest.name)
    table_path = concat("version", lit("/records")).alias("path")
    files = latest.read("report").filter(is_current).select("file_id", table_path)
    return partitioned_csv.read(files, latest.root, "file_id", latest.schema("records"))


def export_archives(
    spark: SparkSession,
    folder: str,
    out: str,
    file_id: FileIdRule = hash_of_path,
    manifests: str | None = None,
) -> Version:
    """Publish the register records in a folder of ZIP archives.

    Tables: `records` (CSV), `archives` (their paths) and `broken` (skipped members and archives).
    If `manifests` is set, only the archives listed there are read, and missing archives are
    reported in `broken`.
    """
    archives = register_zip.list_archives(spark, folder, file_id, manifests)
    extracted = materialize(register_zip.from_folder(archives, folder))
    return Output(spark, out).publish(
        records=TableWriteSpec(register_zip.get_valid_records(extracted), CSV),
        archives=archives,
        broken=archives.join(register_zip.get_extraction_errors(extracted), "file_id"),
    )


def read_archive_export(spark: SparkSession, out: str) -> DataFrame:
    """Read the records most recently published by `export_archives`."""
    return Output(spark, out).read("records", CSV).fillna("")


def merge_register(source: RegisterFiles, out: str) -> Version:
    """Upsert register files into the stored table `businesses`, which has one row per ABN.

    The first run creates the table, and later runs write only new or changed businesses. Merging
    a stale or already merged file is a no-op. The `report` shows which of this run's files were
    malformed or unreadable.
    """
    parsed = materialize(register.parse_records(source.pieces))
    with Output(parsed.sparkSession, out).new_version() as version:
        latest_records = register.build_current_register(
            register.select_valid_records(parsed)
        )
        with version.changing("businesses", latest_records, ["abn"]) as target:
            if target.layers:
                existing = materialize(target.lookup(parsed.select("abn").distinct()))
                latest_records = register.build_current_register(
                    latest_records, existing
                ).subtract(existing)
            target.upsert(latest_records)
        version.write("report", register.file_report(parsed, source.files))
    return version
