"""Reports on senders and message delivery."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from duebook.operators import traffic
from duebook.operators.messages import get_latest_attempts
from duebook.sources.tables import Tables


def latest_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest attempt for each delivery."""
    return get_latest_attempts(Tables(spark, data_dir).attempts)


def sender_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute acceptance, rejection, resend and delivery attempt metrics per sender."""
    tables = Tables(spark, data_dir)
    return traffic.sender_scorecard(tables.messages, tables.deliveries, tables.attempts)


def failure_reason_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the five most frequent rejection reasons and delivery errors per legal entity."""
    tables = Tables(spark, data_dir)
    return traffic.failure_reason_ranking(
        tables.messages, tables.deliveries, tables.attempts
    )


def distinct_senders_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct sender and document counts per legal entity, by month and overall."""
    return traffic.distinct_senders_approx(Tables(spark, data_dir).messages)
