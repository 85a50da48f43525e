"""Message traffic metrics: sender statistics, failure reasons and daily volumes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    date_format,
    desc,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    max_by,
    trunc,
    when,
    xxhash64,
)

from duebook.functions.text import extract_abn, null_if_empty, or_default
from duebook.functions.times import to_local_time
from duebook.operators.messages import (
    ACCEPTED,
    REJECTED,
    failed_deliveries,
    filter_by_state,
    rename_attempt_keys,
    rename_delivery_keys,
    rename_message_keys,
    get_latest_attempts,
)
from duebook.operators.selection import LOCAL_ZONE, event_time
from duebook.plans.keyed import get_top_n_per_group

NO_REASON = "(none)"

# A HyperLogLog sketch with 2**14 registers has a standard error of about 0.8%.
HLL_LG_CONFIG_K = 14


def sender_scorecard(
    messages: DataFrame, deliveries: DataFrame, attempts: DataFrame
) -> DataFrame:
    """Compute acceptance, rejection, resend and delivery attempt metrics for each sender.

    Attempts are pre-aggregated per delivery and then per message, so the joins do not fan out and
    double-count messages.
    """
    per_delivery = (
        rename_attempt_keys(attempts)
        .groupBy("delivery_id")
        .agg(count_distinct("attempt_id").alias("attempts"))
    )
    per_message = (
        rename_delivery_keys(deliveries)
        .join(per_delivery, "delivery_id", "left")
        .groupBy("message_id")
        .agg(
            bool_or(~col("delivered")).alias("failed"),
            F.sum("attempts").alias("attempts"),
        )
    )
    return (
        rename_message_keys(messages)
        .withColumn("sender_abn", extract_abn("sender_value"))
        .filter(col("sender_abn") != "")
        .join(per_message, "message_id", "left")
        .groupBy("sender_abn")
        .agg(
            count("*").alias("message_count"),
            count_distinct("document_id").alias("document_count"),
            count_if(col("message_state") == ACCEPTED).alias("accepted"),
            count_if(col("message_state") == REJECTED).alias("rejected"),
            count_if("failed").alias("undelivered"),
            or_default(F.sum("attempts"), 0).alias("attempt_count"),
            F.min(event_time()).alias("first_seen"),
            F.max(event_time()).alias("last_seen"),
        )
    )


def failure_reason_ranking(
    messages: DataFrame, deliveries: DataFrame, attempts: DataFrame, top: int = 5
) -> DataFrame:
    """Rank the `top` rejection reasons and delivery errors per legal entity, with their shares."""

    def select_failures(df: DataFrame, stage: str, reason_col: str) -> DataFrame:
        return df.select(
            "legal_entity_id",
            lit(stage).alias("stage"),
            or_default(null_if_empty(reason_col), NO_REASON).alias("reason"),
        )

    entity_messages = rename_message_keys(messages).filter(
        col("legal_entity_id").isNotNull()
    )
    undelivered = entity_messages.join(
        failed_deliveries(deliveries), "message_id"
    ).join(get_latest_attempts(attempts), "delivery_id", "left")
    group_cols = ["legal_entity_id", "stage"]
    per_reason = (
        select_failures(
            filter_by_state(entity_messages, REJECTED), "rejection", "rejected_reason"
        )
        .unionByName(select_failures(undelivered, "delivery", "response"))
        .groupBy(*group_cols, "reason")
        .agg(count("*").alias("failures"))
    )
    # Compute totals with groupBy: a window would shuffle all of an entity's reasons into one task.
    totals = per_reason.groupBy(*group_cols).agg(F.sum("failures").alias("total"))
    share = (col("failures") / col("total")).alias("share")
    return (
        get_top_n_per_group(per_reason, group_cols, [desc("failures"), "reason"], top)
        .join(totals, group_cols)
        .select(*group_cols, "position", "reason", "failures", share)
    )


def distinct_senders_approx(messages: DataFrame) -> DataFrame:
    """Estimate distinct senders and documents per legal entity, by UTC month and overall ('all').

    The overall estimate merges the monthly HLL sketches, so each message is read and hashed once.
    """

    def build_sketch(value: Column) -> Column:
        # Hash the value first, because `hll_sketch_agg` ignores empty strings.
        return hll_sketch_agg(when(value.isNotNull(), xxhash64(value)), HLL_LG_CONFIG_K)

    monthly_sketches = (
        messages.filter(col("legal_entity_id").isNotNull() & event_time().isNotNull())
        .groupBy(
            "legal_entity_id", trunc(event_time().cast("date"), "month").alias("month")
        )
        .agg(
            count("*").alias("message_count"),
            build_sketch(null_if_empty(extract_abn("sender_value"))).alias("senders"),
            build_sketch(col("document_id")).alias("documents"),
        )
    )
    periods = array(date_format("month", "yyyy-MM"), lit("all"))
    return (
        monthly_sketches.withColumn("period", explode(periods))
        .groupBy("legal_entity_id", "period")
        .agg(
            F.sum("message_count").alias("message_count"),
            hll_sketch_estimate(hll_union_agg("senders")).alias("senders"),
            hll_sketch_estimate(hll_union_agg("documents")).alias("documents"),
        )
    )


def daily_message_counts(messages: DataFrame, time_zone: str = LOCAL_ZONE) -> DataFrame:
    """Count accepted, rejected and other messages per legal entity and local day.

    Supports both batch and streaming input.
    """
    state = col("message_state")
    return (
        messages.filter(col("legal_entity_id").isNotNull() & event_time().isNotNull())
        .groupBy(
            "legal_entity_id",
            to_local_time(event_time(), time_zone).cast("date").alias("day"),
        )
        .agg(
            count_if(state == ACCEPTED).alias("accepted"),
            count_if(state == REJECTED).alias("rejected"),
            count_if(state.isNull() | ~state.isin(ACCEPTED, REJECTED)).alias("other"),
        )
    )


def attempt_totals(attempts: DataFrame) -> DataFrame:
    """Return the distinct attempt count and the latest attempt for each delivery.

    Supports both batch and streaming input.
    """
    return (
        rename_attempt_keys(attempts)
        .dropDuplicates(["attempt_id"])
        .groupBy("delivery_id")
        .agg(
            count("*").alias("attempt_count"),
            F.max("attempt_id").alias("last_attempt_id"),
            max_by("response", "attempt_id").alias("last_response"),
        )
    )


def failed_delivery_status(totals: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Return the `attempt_totals` rows for failed deliveries, with their `message_id`."""
    return (
        failed_deliveries(deliveries)
        .select("delivery_id", "message_id")
        .join(totals, "delivery_id")
    )
