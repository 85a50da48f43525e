"""Helpers that avoid recomputation: scratch tables, work folders and expression barriers."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, inline, struct

from duebook.session import is_local
from duebook.sources import hadoop

CHECKPOINT_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

Materializer = Callable[[DataFrame], DataFrame]


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder that all executors can access and that survives executor loss.

    On a cluster it must be configured, normally with `spark.checkpoint.dir`. A local session falls
    back to a temporary folder.
    """
    context = spark.sparkContext
    if folder := spark.conf.get(CHECKPOINT_SETTING, None) or context.getCheckpointDir():
        return folder.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="duebook-"))
    return context.getCheckpointDir()


def new_work_folder_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared folder."""
    return f"{get_shared_folder(spark)}/{purpose}-{uuid.uuid4().hex}"


def _write_scratch(
    frame: DataFrame, folder: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    spark = frame.sparkSession
    frame.write.parquet(folder, partitionBy=list(partition_by))
    hadoop.delete_on_exit(spark, folder)
    return spark.read.schema(frame.schema).parquet(hadoop.escape_glob(folder))


def materialize(frame: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write a DataFrame to a Parquet table in the shared folder and read it back.

    The table survives executor loss and is deleted when the application ends. Unlike a checkpoint,
    it supports column pruning and has a known size on disk, so Spark does not choose a broadcast
    join from a stale estimate.
    """
    return _write_scratch(
        frame, new_work_folder_path(frame.sparkSession, "scratch"), partition_by
    )


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a `materialize` function for intermediate steps, and delete its tables on exit.

    Within the block, each step's shuffle files are also cleaned up as soon as its table is written,
    so only one step's shuffle files are on disk at a time. Call the module-level `materialize` on
    any result that must outlive the block.
    """
    folders = []

    def materialize_step(frame: DataFrame) -> DataFrame:
        folders.append(new_work_folder_path(spark, "scratch"))
        return _write_scratch(frame, folders[-1])

    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield materialize_step
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_setting)
        for folder in folders:
            hadoop.delete_temp_folder(spark, folder)


def evaluate_once(frame: DataFrame, **columns: Column) -> DataFrame:
    """Add or replace columns like `withColumns`, evaluating each expression once per row.

    Predicate pushdown inlines a projected column's expression at every reference in a filter, which
    would parse the same JSON or XML many times. Wrapping the columns in a generator blocks it.
    """
    alias_to_name = {f"_once_{name}": name for name in columns if name in frame.columns}
    name_to_alias = {name: alias for alias, name in alias_to_name.items()}
    row = struct(
        *(value.alias(name_to_alias.get(name, name)) for name, value in columns.items())
    )
    result_df = frame.select("*", inline(array(row)))
    return (
        result_df.drop(*name_to_alias).withColumnsRenamed(alias_to_name)
        if alias_to_name
        else result_df
    )


def spread(frame: DataFrame, *keys: str) -> DataFrame:
    """Repartition by `keys` before work that is expensive relative to the size of its input.

    The explicit partition count stops adaptive query execution from coalescing small partitions.
    """
    spark = frame.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return frame.repartition(
        max(shuffle_partitions, spark.sparkContext.defaultParallelism), *keys
    )
