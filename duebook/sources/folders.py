"""Read folders of plain files into file tables, and write file tables back to folders.

A file table has one row per file: `file_id`, `path` (relative and '/'-separated), `is_dir` and
`body`. Operators accept such a table whether it comes from a folder or from the landing zone.

Executors do the listing, reading and writing through Arrow's file systems (local, S3, GCS, Azure,
HDFS). Spark's built-in file sources are unsuitable: they skip folders, empty files and names that
start with '_' or '.', and they cannot report which files were unreadable.
"""

from __future__ import annotations

import posixpath
import re
import uuid
from collections import deque
from collections.abc import Callable, Iterable, Iterator
from contextlib import suppress
from urllib.parse import quote

from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, regexp_extract, xxhash64

from duebook.plans.keyed import union_all
from duebook.plans.lineage import materialize, spread
from duebook.plans.tasks import flat_map, for_each_partition, register_pickle_by_value
from duebook.sources import hadoop

register_pickle_by_value(__name__)

FileIdRule = Callable[[Column], Column]

ENTRIES_PER_WALK = 2_000


def hash_of_path(path: Column) -> Column:
    """Hash the path to produce the default `file_id`, which is stable across runs."""
    return xxhash64(path)


def number_in_name(path: Column) -> Column:
    """Extract the `file_id` from a numbered file name, such as `bulk/1042.xml`."""
    return regexp_extract(path, r"(?:^|/)(-?\d+)[^/]*\z", 1).cast("long")


def resolve_file_system(spark: SparkSession, folder: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark folder path to an Arrow file system and a path within it."""
    uri = re.sub(r"^s3[an]:", "s3:", hadoop.qualify_path(spark, folder))
    return fs.FileSystem.from_uri(quote(uri, safe=":/@"))


def inside(root: str, path: str) -> str:
    """Resolve a relative path against `root`. Raise `ValueError` on path traversal outside it."""
    resolved_path = posixpath.normpath(f"{root}/{path}")
    if not resolved_path.startswith(f"{root}/"):
        raise ValueError(f"The path {path!r} leads out of its folder.")
    return resolved_path


def list_folder(
    spark: SparkSession, folder: str, entries_per_walk: int = ENTRIES_PER_WALK
) -> DataFrame:
    """Recursively list the `path`, `is_dir` and `size` of every entry under a folder.

    Each walk stops after `entries_per_walk` entries, and its unvisited folders are redistributed
    across tasks. Listing a single folder's direct children cannot be parallelized, so a feed with
    millions of files should use subfolders. The listing is materialized eagerly so that retried
    tasks see the same files.
    """
    file_system, root = resolve_file_system(spark, folder)
    if file_system.get_file_info(root).type != fs.FileType.Directory:
        raise FileNotFoundError(f"There is no folder {folder}.")

    def walk(start_dir: str) -> Iterator[tuple]:
        pending_dirs, entry_count = deque([start_dir]), 0
        while pending_dirs and entry_count < entries_per_walk:
            for info in file_system.get_file_info(
                fs.FileSelector(pending_dirs.popleft())
            ):
                entry_count += 1
                if is_dir := info.type == fs.FileType.Directory:
                    pending_dirs.append(info.path)
                yield info.path[len(root) + 1 :], is_dir, info.size, False
        yield from ((dir_path, True, None, True) for dir_path in pending_dirs)

    schema = "path string, is_dir boolean, size long, unopened boolean"
    frontier_df = spark.range(0, 1, 1, 1).select(lit(root).alias("path"))
    listings = []
    while True:
        entries_df = materialize(flat_map(frontier_df, walk, schema))
        listings.append(entries_df.filter("NOT unopened").drop("unopened"))
        pending_df = entries_df.filter("unopened").select("path")
        if pending_df.isEmpty():
            return union_all(listings)
        frontier_df = spread(pending_df, "path")


def list_file_paths(
    spark: SparkSession, folder: str, manifests: str | None = None
) -> DataFrame:
    """Return the `path` of each file under a folder, or of each file named in its manifests.

    `manifests` is a folder of text files with one relative path per line. When given, `folder` is
    never listed, so it can hold any number of files in a flat layout. Paths are deduplicated.
    """
    if manifests is None:
        return list_folder(spark, folder).filter(~col("is_dir")).select("path")
    lines_df = spark.read.text(hadoop.escape_glob(manifests), recursiveFileLookup=True)
    return materialize(lines_df.toDF("path").filter(col("path") != "").distinct())


def read_files(
    entries_df: DataFrame, folder: str, file_id: FileIdRule = hash_of_path
) -> DataFrame:
    """Read the given folder entries (`path`, `is_dir`) into a file table without repartitioning.

    `body` is null if a file is unreadable, is not valid UTF-8, or resolves outside the folder.
    """
    file_system, root = resolve_file_system(entries_df.sparkSession, folder)

    def read_text(path: str) -> str | None:
        try:
            with file_system.open_input_stream(
                inside(root, path), compression=None
            ) as stream:
                return stream.readall().decode()
        except (OSError, ValueError):
            return None

    def read_entry(path: str, is_dir: bool) -> Iterator[tuple]:
        yield path, is_dir, None if is_dir else read_text(path)

    schema = "path string, is_dir boolean, body string"
    files = flat_map(entries_df.select("path", "is_dir"), read_entry, schema)
    return files.select(file_id(col("path")).alias("file_id"), "*")


def read_folder(
    spark: SparkSession, folder: str, file_id: FileIdRule = hash_of_path
) -> DataFrame:
    """Recursively read a folder into a file table."""
    return read_files(spread(list_folder(spark, folder), "path"), folder, file_id)


def write_file_atomically(
    file_system: fs.FileSystem, target: str, content: bytes | Iterable[bytes]
) -> None:
    """Write to a unique hidden temporary file, then rename it to `target` once complete.

    This way, another attempt of the same task cannot truncate the file, whether it succeeds or fails.
    """
    temp_path = f"{posixpath.dirname(target)}/.{uuid.uuid4().hex}.part"
    try:
        with file_system.open_output_stream(
            temp_path, compression=None, buffer_size=1 << 16
        ) as stream:
            stream.writelines([content] if isinstance(content, bytes) else content)
        file_system.move(temp_path, target)
    except BaseException:
        with suppress(OSError):
            file_system.delete_file(temp_path)
        raise


def write_folder(files: DataFrame, folder: str) -> None:
    """Write each row's `body`, text or binary, to its `path` under a new folder.

    A path that resolves outside the folder fails the job.
    """
    file_system, root = resolve_file_system(files.sparkSession, folder)
    file_system.create_dir(root)

    def write_partition(rows: Iterator[tuple]) -> None:
        created_dirs = {root}
        for path, body in rows:
            target = inside(root, path)
            if (parent := posixpath.dirname(target)) not in created_dirs:
                file_system.create_dir(parent)
                created_dirs.add(parent)
            write_file_atomically(file_system, target, body)

    for_each_partition(
        files.select("path", col("body").cast("binary")), write_partition
    )
