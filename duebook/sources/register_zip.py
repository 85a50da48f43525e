"""Extract business-register records from the XML members of ZIP archives.

Spark cannot read ZIP archives, so executors open them in Python. Each member is streamed twice,
first to check that it is well-formed and then to emit its records, and is never fully loaded into
memory. The result has one row per record, plus one `error` row per unreadable member or archive.
"""

from __future__ import annotations

import io
import lzma
import zipfile
import zlib
from collections.abc import Iterator
from typing import IO
from xml.etree import ElementTree

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from duebook.plans.lineage import spread
from duebook.plans.tasks import flat_map, register_pickle_by_value
from duebook.sources.folders import (
    FileIdRule,
    list_file_paths,
    hash_of_path,
    inside,
    resolve_file_system,
)
from duebook.sources.register_xml import RECORD_TAG

register_pickle_by_value(__name__)

# Maps each output column to its XML path within a record.
FIELD_PATHS = {
    "abn": "ABN",
    "entity_type": "EntityType/EntityTypeText",
    "legal_name": "MainEntity/LegalName",
    "gst_status": "GST/GSTStatus",
    "gst_registration_date": "GST/GSTRegistrationDate",
}

RECORD_SCHEMA = "file_id long, member string, " + ", ".join(
    f"{n} string" for n in FIELD_PATHS
)

_RESULT_SCHEMA = f"{RECORD_SCHEMA}, error string"
_NULL_FIELD_VALUES = (None,) * len(FIELD_PATHS)
_CHUNK_BYTES = 1 << 20

# Exceptions raised by truncated, corrupt, encrypted or badly encoded content.
_CORRUPT_ARCHIVE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    ElementTree.ParseError,
    EOFError,
    LookupError,
    OSError,
    RuntimeError,
    ValueError,
)


def _find_xml_members(archive: zipfile.ZipFile) -> list[int]:
    """Return the positions of the top-level `.xml` members, since names may not be unique."""
    names = enumerate(archive.namelist())
    return [
        position
        for position, name in names
        if name.endswith(".xml") and "/" not in name
    ]


def _check_well_formed(stream: IO[bytes]) -> None:
    parser = ElementTree.XMLParser(target=object())
    while chunk := stream.read(_CHUNK_BYTES):
        parser.feed(chunk)
    parser.close()


def _parse_records(stream: IO[bytes]) -> Iterator[list[str]]:
    ancestors, record_depth = [], 0
    for event, element in ElementTree.iterparse(stream, events=("start", "end")):
        if event == "start":
            record_depth += bool(ancestors) and element.tag == RECORD_TAG
            ancestors.append(element)
            continue
        ancestors.pop()
        if ancestors and element.tag == RECORD_TAG:
            record_depth -= 1
            yield [element.findtext(path, "") for path in FIELD_PATHS.values()]
        if ancestors and not record_depth:
            ancestors[-1].remove(element)


def _read_member_rows(
    file_id: int, archive: zipfile.ZipFile, position: int
) -> Iterator[tuple]:
    member = archive.infolist()[position]
    try:
        with archive.open(member) as stream:
            _check_well_formed(stream)
    except _CORRUPT_ARCHIVE_ERRORS as error:
        yield file_id, member.filename, *_NULL_FIELD_VALUES, str(error)
        return
    with archive.open(member) as stream:
        for values in _parse_records(stream):
            yield file_id, member.filename, *values, None


def from_table(files_df: DataFrame) -> DataFrame:
    """Read archives that are small enough to be stored in a table's `zip_bytes` column."""

    def read_archive(file_id: int, content: bytes | None) -> Iterator[tuple]:
        try:
            archive = zipfile.ZipFile(io.BytesIO(content or b""))
        except _CORRUPT_ARCHIVE_ERRORS as error:
            yield file_id, None, *_NULL_FIELD_VALUES, str(error)
            return
        for position in _find_xml_members(archive):
            yield from _read_member_rows(file_id, archive, position)

    return flat_map(
        spread(files_df.select("file_id", "zip_bytes"), "file_id"),
        read_archive,
        _RESULT_SCHEMA,
    )


def list_archives(
    spark: SparkSession,
    folder: str,
    file_id_fn: FileIdRule = hash_of_path,
    manifests: str | None = None,
) -> DataFrame:
    """Return the `file_id` and `path` of each `.zip` file found by `list_file_paths`."""
    archives_df = list_file_paths(spark, folder, manifests).filter(
        col("path").rlike(r"(?i)\.zip\z")
    )
    return archives_df.select(file_id_fn(col("path")).alias("file_id"), "path")


def from_folder(archives_df: DataFrame, folder: str) -> DataFrame:
    """Read the archives returned by `list_archives`, distributing their members across tasks."""
    file_system, root = resolve_file_system(archives_df.sparkSession, folder)

    def list_members(file_id: int, path: str) -> list[tuple]:
        try:
            with file_system.open_input_file(inside(root, path)) as stream:
                positions = _find_xml_members(zipfile.ZipFile(stream))
        except _CORRUPT_ARCHIVE_ERRORS as error:
            return [(file_id, path, None, str(error))]
        return [(file_id, path, position, None) for position in positions]

    def read_member(
        file_id: int, path: str, position: int | None, error: str | None
    ) -> Iterator[tuple]:
        if position is None:
            yield file_id, None, *_NULL_FIELD_VALUES, error
            return
        with file_system.open_input_file(inside(root, path)) as stream:
            yield from _read_member_rows(file_id, zipfile.ZipFile(stream), position)

    members_df = flat_map(
        archives_df,
        list_members,
        "file_id long, path string, position int, error string",
    )
    return flat_map(
        spread(members_df, "file_id", "position"), read_member, _RESULT_SCHEMA
    )


def get_valid_records(extracted_df: DataFrame) -> DataFrame:
    """Return the successfully extracted records."""
    return extracted_df.filter(col("error").isNull()).drop("error")


def get_extraction_errors(extracted_df: DataFrame) -> DataFrame:
    """Return the member and archive errors. `member` is null for archive-level errors."""
    return extracted_df.filter(col("error").isNotNull()).select(
        "file_id", "member", "error"
    )
