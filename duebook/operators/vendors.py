"""Report on vendor tags and reconcile current tags with expected ones."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    bool_or,
    col,
    count_distinct,
    explode_outer,
    when,
)

from duebook.functions.text import or_default
from duebook.functions.variants import get_localized_text
from duebook.operators.participants import get_listed_abns
from duebook.operators.register import ACTIVE
from duebook.operators.selection import Selection, filter_by_company
from duebook.plans.joins import join_aggregated, filter_by_values

INACTIVE_TAG = "ABN Not Active"
NETWORK_TAG = "Peppol Registered"
DASHBOARD_TAGS = (INACTIVE_TAG, NETWORK_TAG)

# Locale fallback order for name lookups.
TAG_LOCALES = ("en_US", "en_AU")
COUNTRY_LOCALES = ("en_US", "en_AU", "en_GB", "en")


def _join_partner_tags(
    partners_df: DataFrame,
    tags_df: DataFrame,
    labels: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Explode each partner's distinct tag codes and join the tags in `labels` as `tag`."""
    selected_tags_df = tags_df.select(
        "code", get_localized_text("name", TAG_LOCALES).alias("tag")
    ).filter(col("tag").isin(list(labels)))
    exploded_df = partners_df.withColumn(
        "code", explode_outer(array_distinct("tag_codes"))
    )
    return exploded_df.join(selected_tags_df, "code", how).withColumnRenamed(
        "id", "partner_id"
    )


def _filter_vendors(partners_df: DataFrame, report_filter: Selection) -> DataFrame:
    with_abn_df = partners_df.filter(col("sanitized_vat").isNotNull())
    vendors_df = filter_by_company(with_abn_df, "company_id", report_filter)
    return filter_by_values(vendors_df, "sanitized_vat", report_filter.vendor_abns)


def count_tagged_vendors(tagged_df: DataFrame, report_filter: Selection) -> DataFrame:
    """Count distinct vendors per company and tag, keeping non-null names that match the filter."""
    named_df = filter_by_values(
        tagged_df.filter(col("name").isNotNull()), "name", report_filter.vendor_names
    )
    vendor_count = count_distinct("partner_id").alias("vendor_count")
    return named_df.groupBy("company_id", "tag").agg(vendor_count)


def tagged_vendor_count(
    partners_df: DataFrame,
    tags_df: DataFrame,
    report_filter: Selection,
    labels: Sequence[str] = DASHBOARD_TAGS,
) -> DataFrame:
    """Count vendors with a non-null name per company and tag label."""
    return count_tagged_vendors(
        _join_partner_tags(
            _filter_vendors(partners_df, report_filter), tags_df, labels
        ),
        report_filter,
    )


def tagged_vendor_detail(
    partners_df: DataFrame,
    tags_df: DataFrame,
    countries_df: DataFrame,
    report_filter: Selection,
    labels: Sequence[str] = DASHBOARD_TAGS,
) -> DataFrame:
    """Return one row per vendor and matching tag. The vendor name filter is not applied."""
    country_names_df = countries_df.select(
        col("id").alias("country_id"),
        get_localized_text("name", COUNTRY_LOCALES).alias("country"),
    )
    return (
        _join_partner_tags(_filter_vendors(partners_df, report_filter), tags_df, labels)
        .join(country_names_df, "country_id", "left")
        .select(
            "company_id",
            "partner_id",
            "name",
            "vat",
            "email",
            "phone",
            "tag",
            "country",
        )
    )


def _get_tag_action(should_have_tag: Column, has_tag: Column) -> Column:
    return (
        when(should_have_tag == has_tag, "keep")
        .when(should_have_tag, "add")
        .otherwise("remove")
    )


def compute_vendor_tag_actions(
    partners_df: DataFrame,
    tags_df: DataFrame,
    register_df: DataFrame,
    participants_df: DataFrame,
) -> DataFrame:
    """Decide whether to 'add', 'remove' or 'keep' each dashboard tag for every vendor with an ABN.

    `register_df` must have one row per ABN. ABNs missing from it are treated as inactive.
    """
    vendors_df = partners_df.withColumnRenamed("sanitized_vat", "abn").filter(
        col("abn").isNotNull()
    )
    current_tags_df = (
        _join_partner_tags(vendors_df, tags_df, DASHBOARD_TAGS, "left")
        .groupBy("partner_id", "abn")
        .agg(
            bool_or(col("tag").eqNullSafe(INACTIVE_TAG)).alias("has_inactive_tag"),
            bool_or(col("tag").eqNullSafe(NETWORK_TAG)).alias("has_network_tag"),
        )
    )
    abn_lookup_df = register_df.join(get_listed_abns(participants_df), "abn", "full")
    is_inactive = ~col("abn_status").eqNullSafe(ACTIVE)
    is_on_network = or_default("listed", False)
    return join_aggregated(current_tags_df, abn_lookup_df, "abn", "left").select(
        "partner_id",
        "abn",
        col("abn_status").alias("register_status"),
        is_on_network.alias("on_network"),
        _get_tag_action(is_inactive, col("has_inactive_tag")).alias(
            "inactive_tag_action"
        ),
        _get_tag_action(is_on_network, col("has_network_tag")).alias(
            "network_tag_action"
        ),
    )
