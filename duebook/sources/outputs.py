"""Versioned job outputs with atomic commits.

Each run writes its tables to a new folder, `<root>/<number>-<label>-<token>/<table>`, and creates
the version's `_COMMITTED` marker last. Readers ignore versions without the marker. An interrupted
run therefore leaves the previous version active, and a rerun supersedes it without overwriting or
deleting anything. No step relies on atomic folder renames, which object stores do not support.

Tables that change little between runs are stored as `layers`, mostly located in earlier versions.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from duebook.plans.parallel import run_concurrently
from duebook.session import apply_runtime_settings
from duebook.sources import hadoop
from duebook.sources.formats import PARQUET, Format
from duebook.sources.key_index import KeyIndex
from duebook.sources.keyed_table import KeyedTable
from duebook.sources.layers import (
    LAYER_PREFIX,
    MANIFEST_FILE,
    LayeredTable,
    read_manifest,
)

COMMIT_MARKER = "_COMMITTED"
SCHEMA_FILE = "_schema.json"


class ConcurrentRunError(RuntimeError):
    """Another run published to the same output while this one was writing."""


class TableWriteSpec(NamedTuple):
    """A DataFrame to write, with its file format and partition columns."""

    rows: DataFrame
    file_format: Format = PARQUET
    partition_by: Sequence[str] = ()


@dataclass(frozen=True)
class Version:
    """The output tables of one run. During a write, `previous` is the latest committed version."""

    spark: SparkSession = field(compare=False, repr=False)
    root: str
    name: str
    previous: Version | None = field(default=None, compare=False, repr=False)

    @property
    def number(self) -> int:
        return int(self.name.split("-")[0])

    @property
    def label(self) -> str:
        return self.name.split("-")[1]

    @property
    def folder(self) -> str:
        return f"{self.root}/{self.name}"

    def path(self, table: str) -> str:
        return f"{self.folder}/{table}"

    def schema(self, table: str) -> StructType:
        """Read a table's saved schema, which cannot be inferred if there are no data files."""
        schema_json = hadoop.read_file(self.spark, f"{self.path(table)}/{SCHEMA_FILE}")
        return StructType.fromJson(json.loads(schema_json))

    def read(self, table: str, file_format: Format = PARQUET) -> DataFrame:
        """Read a table from this version."""
        layered_table = self.layered(table)
        return (
            layered_table.read()
            if layered_table
            else read_versions([self], table, file_format)
        )

    def layered(self, table: str) -> LayeredTable | None:
        """Open a layered table in this version, or return None if it is not layered."""
        if (manifest := read_manifest(self.spark, self.path(table))) is None:
            return None
        table_cls = KeyedTable if "keys" in manifest else KeyIndex
        return table_cls(self.spark, self.path(table), **manifest)

    def all_layered(self) -> list[LayeredTable]:
        """Return all layered tables in this version."""
        tables = hadoop.list_folders_containing(self.spark, self.folder, MANIFEST_FILE)
        return [self.layered(table) for table in tables]

    def _inherited(self, table: str) -> dict | None:
        return self.previous and read_manifest(self.spark, self.previous.path(table))

    @contextmanager
    def changing(
        self,
        table: str,
        template_df: DataFrame,
        keys: Sequence[str],
        with_action: bool = False,
    ) -> Iterator[KeyedTable]:
        """Yield a keyed table to modify, starting from its state in the previous version.

        A new table starts empty, with the columns of `template_df`.
        """
        manifest = self._inherited(table)
        settings = manifest or KeyedTable.settings_for(template_df, keys, with_action)
        keyed_table = KeyedTable(self.spark, self.path(table), **settings)
        if self.previous and not manifest:
            # The previous version wrote a full snapshot, so load it as the base layer.
            keyed_table.upsert(self.previous.read(table).select(*template_df.columns))
        yield keyed_table
        keyed_table.save()

    def upsert(
        self, table: str, df: DataFrame, keys: Sequence[str], with_action: bool = False
    ) -> None:
        """Upsert full rows by key, writing only the rows in `df`."""
        with self.changing(table, df, keys, with_action) as keyed_table:
            keyed_table.upsert(df)

    @contextmanager
    def indexing(
        self,
        table: str,
        column: str,
        key_type: str,
        load_history: Callable[[], DataFrame] | None = None,
    ) -> Iterator[KeyIndex]:
        """Yield a key index to append to, starting from its state in the previous version.

        If a previous version exists but has no such index, backfill it from `load_history`.
        """
        manifest = self._inherited(table)
        settings = manifest or KeyIndex.settings_for(column, key_type)
        index = KeyIndex(self.spark, self.path(table), **settings)
        if load_history and self.previous and not manifest:
            index.add(load_history().select(column).distinct())
        yield index
        index.save()

    def write(
        self,
        table: str,
        df: DataFrame,
        file_format: Format = PARQUET,
        partition_by: Sequence[str] = (),
    ) -> None:
        """Write a table, partitioned by the `partition_by` columns, and save its schema."""
        df.write.partitionBy(list(partition_by)).save(self.path(table), **file_format)
        self.record_schema(table, df.schema)

    def record_schema(self, table: str, schema: StructType) -> None:
        """Save a table's schema next to its data files, regardless of how they were written."""
        hadoop.create_file(
            self.spark, f"{self.path(table)}/{SCHEMA_FILE}", schema.json()
        )

    def write_all(self, **tables: DataFrame | TableWriteSpec) -> None:
        """Write tables concurrently. A plain DataFrame is written as unpartitioned Parquet."""

        def write_table(name: str) -> None:
            table = tables[name]
            self.write(
                name,
                *(
                    table
                    if isinstance(table, TableWriteSpec)
                    else TableWriteSpec(table)
                ),
            )

        run_concurrently(self.spark, write_table, tables)


def read_versions(
    versions: Sequence[Version], table: str, file_format: Format = PARQUET
) -> DataFrame:
    """Read a table across one or more versions in a single scan."""
    last_version = versions[-1]
    schema = last_version.schema(table)
    paths = [hadoop.escape_glob(version.path(table)) for version in versions]
    return last_version.spark.read.load(paths, schema=schema, **file_format).select(
        *schema.names
    )


class Output:
    """A job's versioned output folder. Supports only one writer at a time."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = apply_runtime_settings(spark)
        self.root = str(root).rstrip("/")

    def versions(self) -> list[Version]:
        """List the committed versions, oldest first."""
        names = hadoop.list_folders_containing(self.spark, self.root, COMMIT_MARKER)
        return [Version(self.spark, self.root, name) for name in sorted(names)]

    def latest(self) -> Version | None:
        """Return the latest committed version, or None if there is none."""
        names = hadoop.matches(self.spark, self.root, "[0-9]*-*")
        versions = (Version(self.spark, self.root, name) for name in names)
        return next(
            (v for v in versions if hadoop.exists(self.spark, v.path(COMMIT_MARKER))),
            None,
        )

    def has(self, label: str) -> bool:
        """Return whether a committed version with this label exists."""
        marker_glob = f"*-{hadoop.escape_glob(label)}-*/{COMMIT_MARKER}"
        return any(hadoop.matches(self.spark, self.root, marker_glob))

    def _published(self) -> list[Version]:
        versions = self.versions()
        if not versions:
            raise FileNotFoundError(f"Nothing has been published to {self.root}.")
        return versions

    def current(self) -> Version:
        """Return the latest committed version, or raise `FileNotFoundError` if there is none."""
        return self.latest() or self._published()[-1]

    def read(self, table: str, file_format: Format = PARQUET) -> DataFrame:
        """Read a snapshot table from the latest committed version."""
        return self.current().read(table, file_format)

    def read_appended(self, table: str, file_format: Format = PARQUET) -> DataFrame:
        """Read an unpartitioned, append-only table across all committed versions."""
        return read_versions(self._published(), table, file_format)

    @contextmanager
    def new_version(self, label: str = "run") -> Iterator[Version]:
        """Yield a new version to write to, and commit it if the block exits without an error."""
        if not re.fullmatch(r"\w+", label, re.ASCII):
            raise ValueError(
                f"A label has only letters, digits and underscores: {label!r}"
            )
        previous = self.latest()
        number = previous.number + 1 if previous else 1
        name = f"{number:09d}-{label}-{uuid.uuid4().hex[:8]}"
        version = Version(self.spark, self.root, name, previous)
        yield version
        if self.latest() != previous:
            raise ConcurrentRunError(
                f"{self.root} changed during this run; run it again."
            )
        hadoop.create_file(self.spark, version.path(COMMIT_MARKER))

    def publish(self, **tables: DataFrame | TableWriteSpec) -> Version:
        """Write tables and commit them as the next version."""
        with self.new_version() as version:
            version.write_all(**tables)
        return version

    def compact(self) -> None:
        """Compact the current layered tables to drop superseded rows. Reads are unaffected."""
        for table in self.current().all_layered():
            table.compact()

    def expire(self, keep: int = 1) -> list[str]:
        """Expire layers not referenced by the latest `keep` versions, e.g. after `compact`.

        Only layers written by this application are deleted. Layers created by other runs are never
        deleted here: their paths are returned for the storage owner to clean up. Layers from a run
        that may still be in progress are neither deleted nor returned.
        """
        if keep < 1:
            raise ValueError("The version in force must be kept.")
        retained = self._published()[-keep:]
        tables = (table for version in retained for table in version.all_layered())
        referenced = {layer.folder for table in tables for layer in table.layers}
        expired_paths = {
            f"{self.root}/{folder}"
            for folder in hadoop.matches(
                self.spark, self.root, f"[0-9]*-*/*/{LAYER_PREFIX}*"
            )
            if folder not in referenced
            and int(folder.partition("-")[0]) <= retained[-1].number
        }
        return sorted(
            expired_paths - hadoop.delete_created_folders(self.spark, expired_paths)
        )
