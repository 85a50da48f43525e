"""Read new input incrementally and publish each micro-batch exactly once.

Every micro-batch becomes one version of the job's output, labelled with its batch id. A batch
replayed after a restart is not published again if its label exists. The stream's checkpoint is
stored in the output folder, so the checkpoint and the output stay in sync.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, xxhash64
from pyspark.sql.streaming import DataStreamReader

from duebook.plans.lineage import materialize
from duebook.sources import hadoop
from duebook.sources.folders import FileIdRule, list_folder, read_files
from duebook.sources.outputs import Output, Version

BatchWriter = Callable[[DataFrame, Version], None]

# Approximate number of files per batch. A run processes as many batches as needed.
DOCUMENTS_PER_BATCH = 1_000_000
PARQUET_FILES_PER_BATCH = 1_000

HANDLED_FILES_TABLE = "handled_files"

_MANIFESTS_PER_BATCH = 10_000
_DOCUMENTS_PER_TASK = 500


def _build_stream_reader(spark: SparkSession, files_per_batch: int) -> DataStreamReader:
    # By default Spark ignores files over a week older than the newest one it has seen. It also
    # tracks every file it reads, so use this reader only for manifests and files with many rows.
    return spark.readStream.options(
        recursiveFileLookup=True,
        maxFilesPerTrigger=files_per_batch,
        maxFileAge="36500d",
    )


def read_parquet_stream(
    spark: SparkSession, landing: str, schema: str, files_per_batch: int
) -> DataFrame:
    """Read the Parquet files under a landing folder as a streaming DataFrame."""
    return (
        _build_stream_reader(spark, files_per_batch)
        .schema(schema)
        .parquet(hadoop.escape_glob(landing))
    )


def _run_to_completion(
    stream: DataFrame,
    output: Output,
    process_batch: Callable[[DataFrame, int], None],
    output_mode: str,
) -> None:
    writer = stream.writeStream.outputMode(output_mode).foreachBatch(process_batch)
    query = writer.trigger(availableNow=True).start(
        checkpointLocation=f"{output.root}/checkpoint"
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def publish_batches(
    stream: DataFrame,
    output: Output,
    write_batch: BatchWriter,
    output_mode: str = "append",
) -> None:
    """Process all available input, publishing one output version per micro-batch, then stop."""

    def publish_batch(batch: DataFrame, batch_id: int) -> None:
        label = f"batch{batch_id}"
        if output.has(label):
            # Stateful operators commit their state only when the batch is computed.
            batch.write.format("noop").mode("append").save()
            return
        with output.new_version(label) as version:
            write_batch(batch, version)

    _run_to_completion(stream, output, publish_batch, output_mode)


def publish_files(
    landing: str,
    output: Output,
    write_batch: BatchWriter,
    file_id: FileIdRule,
    files_per_batch: int,
    manifests: str | None = None,
) -> None:
    """Pass each new text file to `write_batch` once, as a row of `file_id`, `path` and `body`.

    `manifests` is a folder of text files in which producers list the files they have delivered, one
    relative path per line. It is read as a stream and the landing folder is never listed, so a
    run's cost scales with its new files. Without it, the executors list the whole folder.

    Processed paths are tracked in a `KeyIndex`, committed with the output of `write_batch`. Files
    must appear atomically. A listing ignores names that start with '_' or '.', so a producer can
    write under such a name and then rename the file.
    """

    def publish_new_files(paths: DataFrame, _batch_id: int = 0) -> None:
        new_paths = materialize(
            paths.select("path").filter(col("path") != "").distinct()
        )
        if latest_version := output.latest():
            new_paths = materialize(
                latest_version.layered(HANDLED_FILES_TABLE).unseen(new_paths)
            )
        num_files = new_paths.count()
        # The first run publishes even without input, so that readers find empty tables.
        num_batches = math.ceil(num_files / files_per_batch) or int(
            output.latest() is None
        )
        for batch_index in range(num_batches):
            batch_paths = new_paths.filter(
                pmod(xxhash64("path"), lit(num_batches)) == batch_index
            )
            entries = batch_paths.repartition(
                num_files // (num_batches * _DOCUMENTS_PER_TASK) + 1, "path"
            )
            with output.new_version("files") as version:
                files = read_files(
                    entries.withColumn("is_dir", lit(False)), landing, file_id
                )
                write_batch(files.drop("is_dir"), version)
                with version.indexing(
                    HANDLED_FILES_TABLE, "path", "string"
                ) as processed_paths:
                    processed_paths.add(batch_paths)

    if manifests is None:
        is_visible_file = ~col("is_dir") & ~col("path").rlike("(^|/)[_.]")
        publish_new_files(list_folder(output.spark, landing).filter(is_visible_file))
        return
    manifest_stream = _build_stream_reader(output.spark, _MANIFESTS_PER_BATCH).text(
        hadoop.escape_glob(manifests)
    )
    _run_to_completion(
        manifest_stream.toDF("path"), output, publish_new_files, "append"
    )
    if output.latest() is None:
        publish_new_files(output.spark.createDataFrame([], "path string"))
