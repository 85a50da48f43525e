"""Tests for the physical plan properties that the jobs need to scale on a large cluster."""

from __future__ import annotations

import re

import pytest
from pyspark.sql.functions import col, when, xxhash64

from duebook.plans.joins import join_aggregated, left_join_children
from duebook.queries import get_standard_queries
from tests.support import to_multiset, get_executed_plan

QUERIES = get_standard_queries()


@pytest.fixture
def as_if_large(configure):
    """Simulate large inputs by disabling auto-broadcast and lowering the skew threshold."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
        }
    )


@pytest.fixture
def facts(spark):
    """Return a skewed fact table in which a third of the rows have join key 0."""
    join_key = when(col("id") % 3 == 0, 0).otherwise(col("id") % 1000)
    return spark.range(0, 12_000, 1, 8).select(
        "id", join_key.alias("key"), xxhash64("id").alias("load")
    )


@pytest.fixture
def plan_of(spark, sample_dir, configure):
    configure({"spark.sql.maxMetadataStringLength": "2000"})
    return lambda name: get_executed_plan(QUERIES[name](spark, sample_dir))


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_join_aggregated_enables_skew_join_optimization(spark, as_if_large, facts, how):
    counts_df = spark.range(5000).groupBy((col("id") % 500).alias("key")).count()
    baseline_df = facts.join(counts_df, "key", how)
    optimized_df = join_aggregated(facts, counts_df, "key", how)
    assert "skew=true" not in get_executed_plan(baseline_df)
    assert "skew=true" in get_executed_plan(optimized_df)
    assert to_multiset(optimized_df) == to_multiset(baseline_df)


def test_left_join_children_enables_skew_join_optimization(spark, as_if_large, facts):
    parents_df = spark.range(2000).toDF("key")
    baseline_df = parents_df.join(facts, "key", "left")
    optimized_df = left_join_children(parents_df, facts, "key")
    assert "skew=true" not in get_executed_plan(baseline_df)
    assert "skew=true" in get_executed_plan(optimized_df)
    assert to_multiset(optimized_df) == to_multiset(baseline_df)


def test_accepted_detail_prunes_message_state_before_joins(plan_of):
    plan = plan_of("accepted_detail")
    assert "EqualTo(message_state,ACCEPTED)" in plan
    assert not re.search(r"Project \[[^\n]*(?<!AS )message_state#", plan)


def test_migration_pushes_down_table_name_filter(plan_of):
    assert re.search(r"PushedFilters: [^\n]*In\(table_name", plan_of("migrate_rows"))


def test_rejected_detail_pushes_down_filters_and_prunes_unused_columns(plan_of):
    plan = plan_of("rejected_detail")
    pushed_filters = " ".join(re.findall(r"PushedFilters: \[.*?\], ReadSchema", plan))
    assert "EqualTo(message_state,REJECTED)" in pushed_filters
    assert "GreaterThanOrEqual(offset_date_time" in pushed_filters
    assert "LessThan(created_date_time" in pushed_filters
    assert "erp_tries" not in plan and "extracted_fields" not in plan


def test_daily_interest_avoids_aggregation_and_range_join(plan_of, as_if_large):
    assert not re.search(
        "Aggregate|NestedLoop|Cartesian", plan_of("late_payment_daily_interest")
    )


@pytest.mark.parametrize(
    "name",
    [
        "invoice_quarantine",
        "tax_enrich_lines",
        "invoice_request_xml",
        "participant_flatten",
    ],
)
def test_documents_are_parsed_once_in_the_jvm_without_a_shuffle(plan_of, name):
    plan = plan_of(name)
    assert plan.count("parseJson") == 1
    assert not re.search("Exchange|Python|Arrow", plan)


def test_register_records_are_parsed_once(plan_of):
    assert plan_of("registry_flatten").count("from_xml") == 1


@pytest.mark.parametrize(
    "name", ["vendor_interest_ranking", "failure_reason_ranking", "record_search"]
)
def test_rankings_apply_partial_window_group_limit_before_shuffle(plan_of, name):
    assert re.search(r"WindowGroupLimit .*Partial", plan_of(name))
