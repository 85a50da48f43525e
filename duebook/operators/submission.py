"""Classify and deduplicate landed invoice documents so that each is submitted only once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, sha2, struct, unhex, when

from duebook.operators.supplier_invoice import (
    is_new_document,
    reference_name,
    update_target_id,
)
from duebook.plans.joins import join_aggregated

ADD, UPDATE = QUEUED = ("add", "update")
REPEAT = "repeat"
NO_TARGET = "no_target"
QUARANTINED = "quarantined"


def extract_file_metadata(validated: DataFrame) -> DataFrame:
    """Return each file's SHA-256 `digest` and its `action` before deduplication.

    Downstream steps compare digests, so file contents are never shuffled.
    """
    action = (
        when(col("failure").isNotNull(), QUARANTINED)
        .when(is_new_document(), ADD)
        .when(col("target_id").isNull(), NO_TARGET)
        .otherwise(UPDATE)
    )
    return validated.withColumn("target_id", update_target_id()).select(
        "file_id",
        "landed_at",
        unhex(sha2("body", 256)).alias("digest"),
        action.alias("action"),
        reference_name().alias("reference_name"),
        "target_id",
    )


def build_ledger_entries(
    file_metadata: DataFrame, processed: DataFrame | None = None
) -> DataFrame:
    """Assign each file its final `action`, keeping `reference_name` and `target_id` for updates.

    A valid file is marked `REPEAT` if its `digest` is in `processed` or matches an earlier file,
    ordered by `landed_at` and then `file_id`. `file_metadata`, the output of
    `extract_file_metadata`, is read twice.
    """
    action = col("action")
    first_seen = file_metadata.groupBy("digest").agg(
        F.min(struct("landed_at", "file_id")).alias("first")
    )
    if processed is not None:
        first_seen = join_aggregated(
            first_seen, processed.select("digest").distinct(), "digest", "left_anti"
        )
    keep_action = (action == QUARANTINED) | (col("first.file_id") == col("file_id"))
    return (
        join_aggregated(file_metadata, first_seen, "digest", "left")
        .withColumn("action", when(keep_action, action).otherwise(REPEAT))
        .withColumns(
            {
                name: when(action == UPDATE, col(name))
                for name in ("reference_name", "target_id")
            }
        )
        .select(*file_metadata.columns)
    )
