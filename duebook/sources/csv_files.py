"""Read and write single, named CSV files for users and tools that cannot handle part files.

Lines are formatted in parallel in the JVM. Each file must be written sequentially, so a single
task streams its sorted lines to storage without holding them all in memory.
"""

from __future__ import annotations

import csv
import io
from collections.abc import Iterator, Sequence
from itertools import groupby
from operator import itemgetter

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    concat,
    lit,
    octet_length,
    replace,
    when,
)

from duebook.plans.lineage import spread
from duebook.plans.tasks import flat_map, for_each_partition, register_pickle_by_value
from duebook.sources.folders import (
    list_file_paths,
    inside,
    resolve_file_system,
    write_file_atomically,
)

register_pickle_by_value(__name__)

# Maximum file name length on common file systems.
MAX_NAME_BYTES = 255


def is_valid_file_name(name: Column) -> Column:
    """Return whether a string is a valid file name with no directory component."""
    return (octet_length(name) <= MAX_NAME_BYTES) & ~name.rlike(r"[/\x00]|\A\.{0,2}\z")


def format_csv_line(values: Sequence[Column]) -> Column:
    """Format string columns as a CRLF-terminated RFC 4180 record. Nulls become empty fields."""

    def quote_field(value: Column) -> Column:
        quoted = concat(lit('"'), replace(value, lit('"'), lit('""')), lit('"'))
        return when(value.rlike(r'[",\r\n]|\A\s|\s\z'), quoted).otherwise(value)

    return concat(array_join(array(*map(quote_field, values)), ",", ""), lit("\r\n"))


def write_lines(lines_df: DataFrame, folder: str) -> None:
    """Write each `line` to the file `name` in a new folder, ordered by `position`, nulls first."""
    file_system, root = resolve_file_system(lines_df.sparkSession, folder)
    file_system.create_dir(root)

    def write_partition(rows: Iterator[tuple]) -> None:
        for name, file_rows in groupby(rows, itemgetter(0)):
            write_file_atomically(
                file_system, inside(root, name), map(itemgetter(1), file_rows)
            )

    sorted_df = spread(lines_df, "name").sortWithinPartitions("name", "position")
    for_each_partition(
        sorted_df.select("name", col("line").cast("binary")), write_partition
    )


def copy_files(names_df: DataFrame, source_dir: str, target_dir: str) -> None:
    """Copy the files listed in the `name` column to a new folder on the same file system."""
    (file_system, source_root), (_, target_root) = (
        resolve_file_system(names_df.sparkSession, path)
        for path in (source_dir, target_dir)
    )

    def copy_partition(rows: Iterator[tuple]) -> None:
        for (name,) in rows:
            with file_system.open_input_stream(
                inside(source_root, name), compression=None
            ) as stream:
                write_file_atomically(
                    file_system,
                    inside(target_root, name),
                    iter(lambda: stream.read(1 << 20), b""),
                )

    for_each_partition(spread(names_df.select("name"), "name"), copy_partition)


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """Read all CSV files in a folder as rows of `name`, zero-based `record_no` and `fields`."""
    file_system, root = resolve_file_system(spark, folder)

    def parse_file(name: str) -> Iterator[tuple]:
        csv.field_size_limit(2**31 - 1)
        with file_system.open_input_file(inside(root, name)) as file:
            records = csv.reader(io.TextIOWrapper(file, "utf-8", newline=""))
            yield from (
                (name, record_no, fields) for record_no, fields in enumerate(records)
            )

    paths_df = spread(list_file_paths(spark, folder), "path").filter(
        ~col("path").endswith(".part")
    )
    return flat_map(
        paths_df, parse_file, "name string, record_no long, fields array<string>"
    )
