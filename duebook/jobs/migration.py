"""Jobs that migrate records from the old databases into stored destination tables."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from itertools import islice
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    concat,
    count,
    count_if,
    explode,
    lit,
    size,
    transform,
)

from duebook.operators import migration, waves
from duebook.operators.catalog import compute_sequence_restarts
from duebook.operators.extract import extract_company_records
from duebook.operators.mapping import generate_specs
from duebook.operators.records import (
    NEW,
    OLD,
    RECORD_KEY,
    TABLE_KEY,
    find_malformed_rows,
    select_side_records,
    filter_well_formed,
)
from duebook.plans.lineage import materialize, scratch_tables
from duebook.plans.parallel import run_concurrently
from duebook.sources.database_dump import load_records
from duebook.sources.jdbc import Database, upsert_table
from duebook.sources.keyed_table import ACTIONS, KEPT
from duebook.sources.outputs import Output, Version
from duebook.sources.specs import as_json_lines, read_spec_lines

log = logging.getLogger(__name__)

# Number of tables to fetch, stage and publish per batch.
TABLES_PER_PAGE = 1_000
_MAX_REPORTED_ERRORS = 100
_BRIDGE_KEY = ("db_id", "local_id", "source_column")


class SpecError(ValueError):
    """Raised when the mapping specs fail validation."""


def upsert_records(incoming: DataFrame, out: str) -> Version:
    """Upsert whole records by ID into the stored table `records`, writing only those records.

    The first run creates the table. The `action` column shows what the latest run did with each
    record.
    """
    with Output(incoming.sparkSession, out).new_version() as version:
        records = incoming.select(*RECORD_KEY, "definition")
        version.upsert("records", records, RECORD_KEY, with_action=True)
    return version


def get_table_output(spark: SparkSession, out: str, table: str) -> Output:
    """Return the `Output` that `migrate_databases` writes `table` to."""
    return Output(spark, f"{out}/table-{quote(table, safe='')}")


def _validate_table_specs(
    specs: DataFrame, rules: DataFrame, requested_tables: Sequence[str] | None
) -> DataFrame:
    """Return the `table_name` of each table to migrate.

    Raises `SpecError` with the first errors found if validation fails.
    """
    table_names = specs.select("table_name")
    if requested_tables is not None:
        name_column = explode(lit(list(requested_tables)).cast("array<string>")).alias(
            "table_name"
        )
        table_names = specs.sparkSession.range(1).select(name_column)
    default_errors = transform(
        "unsafe_defaults", lambda n: concat(lit("default for "), n)
    )
    validated = table_names.join(rules, "table_name", "left").select(
        "table_name", concat("problems", default_errors).alias("problems")
    )
    validated, is_unparsed = materialize(validated.distinct()), col("problems").isNull()

    def take_matching(condition: Column) -> list[Row]:
        return (
            validated.filter(condition)
            .orderBy(*validated.columns)
            .take(_MAX_REPORTED_ERRORS)
        )

    errors = [
        (
            f"{table} has a bad {', '.join(problems)}"
            if problems
            else f"{table} has no valid spec"
        )
        for table, problems in take_matching(
            (size("problems") > 0) | (is_unparsed & (requested_tables is not None))
        )
    ]
    if errors:
        raise SpecError("; ".join(errors))
    for table, _ in take_matching(is_unparsed):
        log.warning("Skipping %s, whose spec is not a JSON object.", table)
    return validated.filter(~is_unparsed).select("table_name")


def _replace_bridges(version: Version, bridges: DataFrame, incoming: DataFrame) -> None:
    """Replace all stored bridge rows of the incoming records with `bridges`."""
    with version.changing("bridges", bridges, _BRIDGE_KEY) as target:
        record_keys = incoming.selectExpr("db_id", "id AS local_id")
        target.upsert(
            bridges, deleted=target.lookup(record_keys) if target.layers else None
        )


def _count_rows_by_table(records: DataFrame) -> DataFrame:
    counts = (count_if(col("action") == action).alias(action) for action in ACTIONS)
    return records.groupBy(*TABLE_KEY).agg(*counts)


def migrate_databases(
    dumps: DataFrame,
    specs: DataFrame,
    out: str,
    company_id: int | None = None,
    tables: Sequence[str] | None = None,
    run_id: str | None = None,
) -> dict[str, Version]:
    """Migrate the given tables, or all tables that have a spec, in every database.

    All specs are validated first. Each table is then published in its own atomic commit, with its
    `records`, `bridges`, `sequences`, a `report` of row counts and the excluded `malformed` rows.
    A table is seeded from the new side of the dumps, and later runs write only their incoming
    rows. Reruns are idempotent, and a rerun with the same `run_id` skips completed tables.
    """
    rules = materialize(migration.parse_specs(specs))
    table_names = (
        _validate_table_specs(specs, rules, tables)
        .orderBy("table_name")
        .toLocalIterator()
    )
    published = {}
    while batch := [name for (name,) in islice(table_names, TABLES_PER_PAGE)]:
        published |= _migrate_tables(dumps, rules, batch, out, company_id, run_id)
    return published


def _migrate_tables(
    dumps: DataFrame,
    rules: DataFrame,
    table_names: list[str],
    out: str,
    company_id: int | None,
    run_id: str | None,
) -> dict[str, Version]:
    spark = dumps.sparkSession
    # Partition the records by table in one pass, to avoid a full scan of the dumps per table.
    batch_filter = (col("kind") == "row") & col("table_name").isin(table_names)
    staged = materialize(dumps.filter(batch_filter), partition_by=["table_name"])
    source = select_side_records(staged, OLD)
    initial = filter_well_formed(select_side_records(staged, NEW))
    incoming = migration.migrate_rows(source, rules, company_id)
    bridges = migration.build_bridge_rows(source, rules, company_id)
    malformed = find_malformed_rows(staged)

    def migrate_table(table: str) -> Version:
        output = get_table_output(spark, out, table)
        table_filter = col("table_name") == table
        if run_id and output.has(run_id):
            return output.current()
        with output.new_version(run_id or "run") as version:
            with version.changing(
                "records", incoming, RECORD_KEY, with_action=True
            ) as target:
                if not target.layers:
                    target.upsert(initial.filter(table_filter))
                target.upsert(incoming.filter(table_filter))
            records = target.read()
            upserted = records.filter(col("action") != KEPT)
            _replace_bridges(version, bridges.filter(table_filter), upserted)
            version.write_all(
                sequences=compute_sequence_restarts(records, TABLE_KEY),
                report=_count_rows_by_table(records),
                malformed=malformed.filter(table_filter),
            )
        return version

    return dict(zip(table_names, run_concurrently(spark, migrate_table, table_names)))


def migrate_in_waves(dumps: DataFrame, specs: DataFrame, out: str) -> Output:
    """Migrate companies in waves, where wave N holds each database's Nth company by ascending ID.

    The stored table `records` is seeded from the new side of the dumps. Each wave is one commit,
    which writes only inserted or updated rows and appends its counts to `report`. Tables that are
    not filtered by company are included in every wave. A rerun resumes at the first incomplete
    wave. Use `Output.compact` and `Output.expire` to reclaim the space of superseded rows.
    """
    output = Output(dumps.sparkSession, out)
    rules = materialize(migration.parse_specs(specs))
    tables = (
        _validate_table_specs(specs, rules, None)
        .agg(collect_set("table_name"))
        .scalar()
    )
    source = select_side_records(dumps, OLD)

    def write_wave_report(
        version: Version, compared: DataFrame, row_counts: DataFrame, wave: int
    ) -> None:
        scheduled = schedule.filter(col("wave") == wave).withColumn("tables", tables)
        scheduled = scheduled.withColumn("table_name", explode("tables"))
        version.write(
            "report", waves.build_wave_report(compared, scheduled, row_counts)
        )

    if output.latest() is None:
        initial = filter_well_formed(
            select_side_records(dumps, NEW).join(rules, "table_name", "left_semi")
        )
        with output.new_version(f"wave{waves.NO_WAVE}") as version:
            version.upsert(
                "records", initial.select(*RECORD_KEY, "definition"), RECORD_KEY
            )
            row_counts = (
                version.read("records")
                .groupBy(*TABLE_KEY)
                .agg(count("*").alias("row_count"))
            )
            version.write_all(
                schedule=waves.build_wave_schedule(source), sizes=row_counts
            )
            schedule, empty_df = version.read("schedule"), initial.limit(0)
            write_wave_report(
                version,
                waves.compare_with_stored(empty_df, empty_df),
                row_counts,
                waves.NO_WAVE,
            )
    initial_version, *completed_waves = output.versions()
    schedule = initial_version.read("schedule")
    remaining_waves = range(
        len(completed_waves) + 1, (schedule.agg(F.max("wave")).first()[0] or 0) + 1
    )
    if not remaining_waves:
        return output

    # Map all records and partition them by wave in one pass, so each wave reads only its own rows.
    mapped = migration.migrate_all_companies(source, rules)
    staged = materialize(waves.assign_waves(mapped, schedule), partition_by=["wave"])
    for wave in remaining_waves:
        with scratch_tables(output.spark) as materialize_temp, output.new_version(
            f"wave{wave}"
        ) as version:
            incoming = waves.get_wave_rows(staged, schedule, wave)
            with version.changing("records", incoming, RECORD_KEY) as target:
                existing = target.lookup(incoming.select(*RECORD_KEY))
                compared = materialize_temp(
                    waves.compare_with_stored(incoming, existing)
                )
                target.upsert(compared.filter("differs").select(*incoming.columns))
            row_counts = (
                initial_version.read("sizes")
                if wave == 1
                else version.previous.read("report")
            )
            write_wave_report(version, compared, row_counts, wave)
    return output


def extract_company(dumps: DataFrame, company_id: int, out: str) -> Version:
    """Publish a company's `records` and all their dependencies, without modifying the dumps.

    `dangling` lists the references in those records that were already broken in the source.
    """
    return Output(dumps.sparkSession, out).publish(
        **extract_company_records(dumps, company_id)._asdict()
    )


def load_migrated(
    migrated: Version, table: str, db_id: str, database: Database
) -> None:
    """Load one table published by `migrate_databases` into a live database.

    Records are loaded first, then bridges, in separate transactions. The load is idempotent.
    """
    db_filter = col("db_id") == db_id
    incoming = migrated.read("records").filter(db_filter & (col("action") != KEPT))
    load_records(incoming, database, table)

    bridges = migrated.read("bridges").filter(db_filter)
    # There is one distinct layout per conversion entry in the table's spec.
    layout = array("relation_table", "local_key", "target_key")
    for (names,) in bridges.select(layout).distinct().collect():
        relation_table, *key_columns = names
        id_pairs = bridges.filter(layout == lit(names)).select("local_id", "target_id")
        upsert_table(
            id_pairs.toDF(*key_columns), database, relation_table, key=key_columns
        )


def migrate_by_catalog(dumps: DataFrame, out: str, tables: Sequence[str]) -> Version:
    """Generate specs for `tables` from each database's catalogs, then migrate using those specs.

    Tables: `specs`, `records` and `rejected`, which lists the columns that need a non-placeholder
    default before their table can be migrated.
    """
    specs = generate_specs(dumps).filter(col("table_name").isin(list(tables)))
    with Output(dumps.sparkSession, out).new_version() as version:
        version.write_all(specs=as_json_lines(specs))
        rules = migration.parse_specs(
            read_spec_lines(version.spark, version.path("specs"))
        )
        rejected = rules.filter(size("unsafe_defaults") > 0)
        version.write_all(
            records=migration.migrate_rows_with_validation(
                select_side_records(dumps, OLD, tables), rules
            ),
            rejected=rejected.select(
                *TABLE_KEY, col("unsafe_defaults").alias("columns")
            ),
        )
    return version
