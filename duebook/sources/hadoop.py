"""Path utilities for jobs, using the same Hadoop file systems that Spark writes to."""

from __future__ import annotations

import re
from collections.abc import Collection, Iterator
from contextlib import closing

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

_created_folders: set[str] = set()


def _resolve_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its file system scheme."""
    file_system, hadoop_path = _resolve_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    file_system, hadoop_path = _resolve_path(spark, path)
    return file_system.exists(hadoop_path)


def get_folder_size(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of all files under a folder."""
    file_system, hadoop_path = _resolve_path(spark, folder)
    return file_system.getContentSummary(hadoop_path).getLength()


def create_file(spark: SparkSession, path: str, text: str = "") -> None:
    """Create a small file, failing if it already exists."""
    file_system, hadoop_path = _resolve_path(spark, path)
    with closing(file_system.create(hadoop_path, False)) as stream:
        stream.write(text.encode())


def read_file(spark: SparkSession, path: str) -> str:
    """Read a small file as text."""
    file_system, hadoop_path = _resolve_path(spark, path)
    with closing(file_system.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def delete_on_exit(spark: SparkSession, folder: str) -> None:
    """Mark a folder just created by this application for deletion on exit."""
    file_system, hadoop_path = _resolve_path(spark, folder)
    file_system.deleteOnExit(hadoop_path)


def delete_temp_folder(spark: SparkSession, folder: str) -> None:
    """Delete a folder now if it was marked by `delete_on_exit`; otherwise do nothing."""
    file_system, hadoop_path = _resolve_path(spark, folder)
    if file_system.cancelDeleteOnExit(hadoop_path):
        file_system.delete(hadoop_path, True)


def register_created_folder(folder: str) -> None:
    """Track a folder that this application has just created under a generated name."""
    _created_folders.add(folder)


def delete_created_folders(spark: SparkSession, unneeded: Collection[str]) -> set[str]:
    """Delete and return only those `unneeded` folders tracked by `register_created_folder`."""
    folders_to_delete = _created_folders.intersection(unneeded)
    for folder in folders_to_delete:
        file_system, hadoop_path = _resolve_path(spark, folder)
        file_system.delete(hadoop_path, True)
        _created_folders.remove(folder)
    return folders_to_delete


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that the path is matched literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def matches(spark: SparkSession, parent: str, pattern: str) -> Iterator[str]:
    """Yield the relative paths under `parent` that match a glob, in reverse order."""
    file_system, hadoop_path = _resolve_path(spark, f"{escape_glob(parent)}/{pattern}")
    statuses = file_system.globStatus(hadoop_path) or []
    depth = pattern.count("/") + 1
    for index in reversed(range(len(statuses))):
        yield "/".join(statuses[index].getPath().toString().split("/")[-depth:])


def list_folders_containing(
    spark: SparkSession, parent: str, file_name: str
) -> list[str]:
    """Return the names of the immediate subfolders of `parent` that contain `file_name`."""
    return [path.partition("/")[0] for path in matches(spark, parent, f"*/{file_name}")]
