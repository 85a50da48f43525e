"""Migrate each database in waves of one company at a time, and report row counts per wave."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, count_if, row_number, when

from duebook.operators.records import (
    COMPANY_TABLE,
    RECORD_KEY,
    TABLE_KEY,
    parse_cells,
    filter_well_formed,
)

INSERTED, CHANGED, IDENTICAL = OUTCOMES = ("inserted", "changed", "identical")

# Sentinel for the destination's state before the first wave, and for rows included in every wave.
NO_WAVE = 0


def build_wave_schedule(source_df: DataFrame) -> DataFrame:
    """Assign a 1-based `wave` to each `company_id` within a `db_id`, in ascending id order."""
    companies_df = filter_well_formed(
        source_df.filter(col("table_name") == COMPANY_TABLE)
    )
    wave = row_number().over(Window.partitionBy("db_id").orderBy("company_id"))
    return (
        companies_df.selectExpr("db_id", "id AS company_id")
        .distinct()
        .withColumn("wave", wave)
    )


def assign_waves(mapped_df: DataFrame, schedule_df: DataFrame) -> DataFrame:
    """Add a `wave` column to the output of `migrate_all_companies`, dropping unscheduled rows."""
    wave = when(col("by_company"), col("wave")).otherwise(NO_WAVE)
    joined_df = mapped_df.join(schedule_df, ["db_id", "company_id"], "left")
    return joined_df.select(*RECORD_KEY, "definition", wave.alias("wave")).dropna(
        subset="wave"
    )


def get_wave_rows(
    assigned_df: DataFrame, schedule_df: DataFrame, wave: int
) -> DataFrame:
    """Return the `assign_waves` rows to load in `wave`, for databases that have that wave."""
    scheduled_df = schedule_df.filter(col("wave") == wave)
    return (
        assigned_df.filter(col("wave").isin(wave, NO_WAVE))
        .join(scheduled_df, "db_id", "semi")
        .drop("wave")
    )


def compare_with_stored(incoming_df: DataFrame, stored_df: DataFrame) -> DataFrame:
    """Add each row's `outcome`, based on parsed cells, and a `differs` flag, based on raw text.

    Parsed cells do not distinguish 1 from "1", so an 'identical' row may still need to be written.
    """
    new = col("definition")
    old = col("stored_definition")
    outcome = (
        when(old.isNull(), INSERTED)
        .when((new == old) | (parse_cells(new) == parse_cells(old)), IDENTICAL)
        .otherwise(CHANGED)
    )
    existing_df = stored_df.select(*RECORD_KEY, new.alias("stored_definition"))
    return incoming_df.join(existing_df, list(RECORD_KEY), "left").select(
        *RECORD_KEY,
        new,
        outcome.alias("outcome"),
        (~new.eqNullSafe(old)).alias("differs"),
    )


def build_wave_report(
    compared_df: DataFrame, scheduled_df: DataFrame, row_counts_df: DataFrame
) -> DataFrame:
    """Count one wave's outcomes for each scheduled table, including those with no incoming rows.

    `row_counts_df` has each table's `row_count` before the wave, to avoid recounting the destination.
    """
    join_keys = list(TABLE_KEY)
    counts = (
        count_if(col("outcome") == outcome).alias(outcome) for outcome in OUTCOMES
    )
    previous_count = col("row_count")
    return (
        scheduled_df.join(
            compared_df.groupBy(*join_keys).agg(*counts), join_keys, "left"
        )
        .join(row_counts_df.select(*join_keys, previous_count), join_keys, "left")
        .fillna(0, [*OUTCOMES, "row_count"])
        .select(
            "db_id",
            "wave",
            "table_name",
            "company_id",
            *OUTCOMES,
            (previous_count - col(CHANGED) - col(IDENTICAL)).alias("untouched"),
            (previous_count + col(INSERTED)).alias("row_count"),
        )
    )
