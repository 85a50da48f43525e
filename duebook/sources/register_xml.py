"""Split business-register XML into one string per `ABR` record.

Spark's XML source drops the rest of a file after a malformed record. Splitting the records first
isolates the failure to that record. Table and folder inputs use the same splitter, which matches
only complete `ABR` tags outside comments, CDATA sections and processing instructions.
"""

from __future__ import annotations

import posixpath
from collections.abc import Sequence
from itertools import zip_longest
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_append,
    coalesce,
    col,
    concat,
    exists,
    floor,
    lit,
    posexplode,
    when,
)

from duebook.functions.xml import split_elements
from duebook.plans.keyed import union_all
from duebook.plans.lineage import evaluate_once, spread
from duebook.plans.parallel import run_concurrently
from duebook.sources import hadoop
from duebook.sources.folders import FileIdRule, list_file_paths, hash_of_path
from duebook.sources.xml_blocks import read_blocks

RECORD_TAG = "ABR"

# Files from a table are parsed in chunks of this many records, which can run in separate tasks.
RECORDS_PER_CHUNK = 500


class RegisterFiles(NamedTuple):
    """File metadata and raw XML records for a set of register files.

    `files` has `file_id`, `path` and `encoding`, which is null for text read from a table. `pieces`
    has `file_id`, `record` and a `position` that increases within each file. A null record marks a
    file, or part of one, that could not be read.
    """

    files: DataFrame
    pieces: DataFrame


def _is_xml_file() -> Column:
    return col("path").rlike(r"(?i)\.xml\z")


def _split_records(body_col: str) -> Column:
    return coalesce(split_elements(body_col, RECORD_TAG), array(lit(None)))


def from_table(files_df: DataFrame) -> RegisterFiles:
    """Read a file table's `.xml` files, distributing large files across tasks before parsing."""
    xml_files_df = files_df.filter(_is_xml_file())
    exploded_records = posexplode(_split_records("body")).alias("position", "record")
    chunked_df = xml_files_df.select("file_id", exploded_records).withColumn(
        "run", floor(col("position") / RECORDS_PER_CHUNK)
    )
    return RegisterFiles(
        xml_files_df.select(
            "file_id", "path", lit(None).cast("string").alias("encoding")
        ),
        spread(chunked_df, "file_id", "run").select(
            "file_id", col("position").cast("long"), "record"
        ),
    )


def _from_folder(
    spark: SparkSession, folder: str, manifests: str | None, file_id_fn: FileIdRule
) -> RegisterFiles:
    paths_df = list_file_paths(spark, folder, manifests).filter(_is_xml_file())
    files_df, blocks_df = read_blocks(paths_df, folder, RECORD_TAG)
    path = concat(lit(f"{posixpath.basename(folder)}/"), "path")
    # Undecodable bytes inside a record corrupt only that record. Elsewhere they may hide records.
    is_complete = col("decoded") | exists(
        "records", lambda record: record.contains("\0")
    )
    records = when(~is_complete, array_append("records", None)).otherwise(
        col("records")
    )
    return RegisterFiles(
        files_df.select(
            file_id_fn(path).alias("file_id"), path.alias("path"), "encoding"
        ),
        evaluate_once(
            blocks_df, records=_split_records("body"), file_id=file_id_fn(path)
        )
        .select("file_id", "start", posexplode(records).alias("place", "record"))
        .selectExpr("file_id", "start + place AS position", "record"),
    )


def from_folders(
    spark: SparkSession,
    folders: Sequence[str],
    file_id_fn: FileIdRule = hash_of_path,
    manifests: Sequence[str] | None = None,
) -> RegisterFiles:
    """Read the `.xml` files under `folders`, prefixing each path with its input folder's name.

    The encoding comes from the byte-order mark or XML declaration and defaults to UTF-8. Files are
    read in splits, so files of any size are distributed across tasks without shuffling their text.

    If given, `manifests` must have one manifest folder per input folder. Only files named in the
    manifests are read, missing files count as unreadable, and the input folders are not listed.
    """
    locations = [hadoop.qualify_path(spark, folder) for folder in folders]
    if len({posixpath.basename(location) for location in locations}) < len(locations):
        raise ValueError(
            "The folders need different names, which tell their files apart."
        )
    if manifests is not None and len(manifests) != len(folders):
        raise ValueError("Each folder needs a folder of manifests of its own.")
    sources = list(zip_longest(locations, manifests or ()))
    results = run_concurrently(
        spark, lambda source: _from_folder(spark, *source, file_id_fn), sources
    )
    file_dfs, record_dfs = zip(*results)
    return RegisterFiles(union_all(file_dfs), union_all(record_dfs))
