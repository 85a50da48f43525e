"""Escalate each stalled voucher exactly once across scheduled runs and restarts.

A voucher becomes due as time passes, without emitting an event, so the stream consists of full
voucher snapshots. Deduplication must never expire, so it relies on a persisted ledger rather than
watermarked state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from duebook.jobs.workflow import get_people
from duebook.operators.escalation import (
    escalate,
    find_escalation_candidates,
    build_escalation_outbox,
)
from duebook.operators.notices import DEFAULT_TEMPLATE, NoticeTemplate
from duebook.plans.keyed import get_top_n_per_group
from duebook.plans.lineage import materialize
from duebook.sources.outputs import Output, Version
from duebook.sources.schemas import TABLES
from duebook.sources.tables import Tables
from duebook.streaming.runner import (
    PARQUET_FILES_PER_BATCH,
    read_parquet_stream,
    publish_batches,
)

# The voucher table schema plus the snapshot timestamp.
SNAPSHOT_SCHEMA = f"{TABLES['vouchers']}, as_of timestamp_ntz"


def escalate_once(
    tables: Tables,
    landing: str,
    output_dir: str,
    template: NoticeTemplate = DEFAULT_TEMPLATE,
    files_per_batch: int = PARQUET_FILES_PER_BATCH,
) -> Output:
    """Process the vouchers that are due for escalation in new Parquet snapshots.

    Appends to the `ledger` and `outbox` tables in one commit, so no notice is lost or duplicated.
    The same commit updates an index of processed ids, so runs do not need to scan the ledger.
    """
    output = Output(tables.spark, output_dir)

    def read_ledger_ids() -> DataFrame:
        return output.read_appended("ledger").selectExpr("voucher_id AS id")

    def write_batch(candidates: DataFrame, version: Version) -> None:
        earliest = materialize(get_top_n_per_group(candidates, ["id"], ["as_of"], 1))
        with version.indexing(
            "handled_vouchers", "id", "bigint", read_ledger_ids
        ) as processed_ids:
            escalated = materialize(
                escalate(processed_ids.unseen(earliest), get_people(tables))
            )
            processed_ids.add(escalated.selectExpr("voucher_id AS id"))
        handled_at = col("as_of").alias("handled_at")
        version.write_all(
            ledger=escalated.select("voucher_id", handled_at, "outcome", "email_to"),
            outbox=build_escalation_outbox(
                escalated, tables.lookup("contract"), template
            ),
        )

    snapshots = read_parquet_stream(
        tables.spark, landing, SNAPSHOT_SCHEMA, files_per_batch
    )
    publish_batches(
        find_escalation_candidates(snapshots, col("as_of")), output, write_batch
    )
    return output
