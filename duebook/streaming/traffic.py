"""Streaming jobs that incrementally update message and delivery metrics.

Neither job uses a watermark, because late-arriving rows must never be dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from duebook.operators.selection import LOCAL_ZONE
from duebook.operators.traffic import (
    attempt_totals,
    daily_message_counts,
    failed_delivery_status,
)
from duebook.plans.lineage import materialize
from duebook.sources.outputs import Output, Version
from duebook.sources.schemas import TABLES
from duebook.streaming.runner import (
    PARQUET_FILES_PER_BATCH,
    read_parquet_stream,
    publish_batches,
)


def count_messages(
    spark: SparkSession,
    landing: str,
    output_dir: str,
    time_zone: str = LOCAL_ZONE,
    files_per_batch: int = PARQUET_FILES_PER_BATCH,
) -> Output:
    """Update the `daily_counts` table from new Parquet files of messages.

    The state holds one row per legal entity and day, regardless of message volume.
    """
    output = Output(spark, output_dir)
    messages = read_parquet_stream(spark, landing, TABLES["messages"], files_per_batch)
    publish_batches(
        daily_message_counts(messages, time_zone),
        output,
        lambda counts, version: version.write("daily_counts", counts),
        output_mode="complete",
    )
    return output


def track_delivery_failures(
    deliveries: DataFrame,
    landing: str,
    output_dir: str,
    files_per_batch: int = PARQUET_FILES_PER_BATCH,
) -> Output:
    """Update the `failed_deliveries` table from new Parquet files of delivery attempts.

    The state holds the attempt ids, so duplicate rows are counted once. Attempts are aggregated
    before the join with deliveries, so a delivery with many retries does not skew the join. Each
    batch upserts only the deliveries that changed.
    """
    output = Output(deliveries.sparkSession, output_dir)

    def upsert_batch(updated_totals: DataFrame, version: Version) -> None:
        # A join may skip one side if the other is empty, so materialize to always update the state.
        status = failed_delivery_status(materialize(updated_totals), deliveries)
        version.upsert("failed_deliveries", status, ["delivery_id"])

    attempts = read_parquet_stream(
        output.spark, landing, TABLES["delivery_attempts"], files_per_batch
    )
    publish_batches(attempt_totals(attempts), output, upsert_batch, "update")
    return output
