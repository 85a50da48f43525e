"""Test helpers for building inputs, comparing results and injecting job failures."""

from __future__ import annotations

import json
import random
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from operator import itemgetter
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from duebook.sources import hadoop
from duebook.sources.outputs import COMMIT_MARKER
from duebook.sources.schemas import TABLES

NON_NULLABLE_COLUMNS = {
    "id",
    "kind",
    "code",
    "file_id",
    "feed",
    "path",
    "is_dir",
    "db_id",
    "side",
    "view_id",
}

# Deduplication keys for tables that may contain exact duplicate rows.
DEDUP_KEYS = {
    "delivery_attempts": ("id",),
    "db_dumps": ("db_id", "side", "kind", "table_name", "name"),
}

# Columns that `write_dirty_dataset` skews by setting a third of the rows to the same value.
SKEWED_COLUMNS = {
    "messages": ("sender_value", "document_id", "attached_invoice_id"),
    "deliveries": ("document_id",),
    "delivery_attempts": ("id_message_del",),
    "ledger_moves": ("partner_id", "voucher_id", "voucher_document_id"),
    "vouchers": ("invoice_owner", "order_number_id"),
    "partners": ("name", "sanitized_vat"),
    "purchase_orders": ("partner_id",),
    "identities": ("parent_id", "ldap_dn"),
}


def build_arrow_table(table: str, rows: Iterable[Mapping]) -> pa.Table:
    return pa.Table.from_pylist(
        list(rows), to_arrow_schema(StructType.fromDDL(TABLES[table]))
    )


def write_tables(folder: Path, **rows: Iterable[Mapping]) -> str:
    for table in {**TABLES, **rows}:
        pq.write_table(
            build_arrow_table(table, rows.get(table, ())), folder / f"{table}.parquet"
        )
    return str(folder)


def read_stored_rows(folder: str, table: str) -> list[dict]:
    return pq.read_table(f"{folder}/{table}.parquet").to_pylist()


def read_feed_rows(folder: str, feed: str) -> list[dict]:
    return [
        row for row in read_stored_rows(folder, "landed_files") if row["feed"] == feed
    ]


def write_dirty_dataset(source_dir: str, folder: Path, seed: int = 7) -> str:
    rng = random.Random(seed)
    for table in TABLES:
        source_table = pq.read_table(f"{source_dir}/{table}.parquet")
        rows = source_table.to_pylist()
        for column in SKEWED_COLUMNS.get(table, ()):
            values = [row[column] for row in rows if row[column] is not None]
            for row in rng.sample(rows, len(rows) // 3):
                row[column] = values[len(values) // 2]
        non_nullable = NON_NULLABLE_COLUMNS | (
            {"name"} if table == "db_dumps" else set()
        )
        for column in sorted(set(source_table.column_names) - non_nullable):
            for row in rng.sample(rows, len(rows) // 20):
                row[column] = None
        if table in DEDUP_KEYS:
            rows = list(
                {itemgetter(*DEDUP_KEYS[table])(row): row for row in rows}.values()
            )
            rows += rng.sample(rows, len(rows) // 10)
        rng.shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, source_table.schema), folder / f"{table}.parquet"
        )
    return str(folder)


def write_files(folder: Path, files: Mapping[str, str | bytes]) -> str:
    folder.mkdir(parents=True, exist_ok=True)
    for path, content in files.items():
        (folder / path).parent.mkdir(parents=True, exist_ok=True)
        (folder / path).write_bytes(
            content.encode() if isinstance(content, str) else content
        )
    return str(folder)


def read_files(folder: str) -> dict[str, str]:
    files = (path for path in Path(folder).rglob("*") if path.is_file())
    return {str(path.relative_to(folder)): path.read_bytes().decode() for path in files}


def make_record(
    table: str, record_id: int | str, fields: object, side: str = "old", db: str = "a"
) -> dict:
    """Build a dump row for a record, serializing `fields` as JSON unless it is a string or None."""
    definition = (
        fields if fields is None or isinstance(fields, str) else json.dumps(fields)
    )
    return make_dump_row("row", table, str(record_id), definition, side, db)


def make_dump_row(
    kind: str,
    table: str | None,
    name: str,
    definition: str | None,
    side: str,
    db: str = "a",
    **extra_fields: str,
) -> dict:
    key = {"db_id": db, "side": side, "kind": kind, "table_name": table, "name": name}
    return {**key, "definition": definition, **extra_fields}


def frozen(value: object) -> object:
    """Convert nested lists, rows and dict values to hashable tuples, rounding any floats."""
    if isinstance(value, dict):
        value = list(value.values())
    if isinstance(value, list | tuple):
        return tuple(map(frozen, value))
    return round(value, 9) if isinstance(value, float) else value


def to_multiset(rows: DataFrame | Iterable, *columns: str) -> Counter:
    """Return rows as a multiset, preserving duplicate counts and ignoring order."""
    if isinstance(rows, DataFrame):
        rows = (rows.select(*columns) if columns else rows).collect()
    return Counter(map(frozen, rows))


def by_key(rows: DataFrame, key: str, *columns: str) -> dict:
    """Map each key to its column value, or a tuple for multiple columns. Keys must be unique."""
    collected = rows.select(key, *columns).collect()
    assert len({row[0] for row in collected}) == len(collected)
    return {row[0]: row[1] if len(columns) == 1 else row[1:] for row in collected}


def run_sql(folder: str, statement: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table in TABLES:
            connection.read_parquet(f"{folder}/{table}.parquet").create_view(table)
        return connection.sql(statement).to_arrow_table()


def assert_matches_sql(result: pa.Table, folder: str, statement: str) -> None:
    expected = run_sql(folder, statement)
    assert result.column_names == expected.column_names
    assert to_multiset(result.to_pylist()) == to_multiset(expected.to_pylist())
    assert result.num_rows > 0


def get_executed_plan(rows: DataFrame) -> str:
    """Run the query and return its final physical plan after adaptive query execution (AQE)."""
    rows.collect()
    return (
        rows._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@contextmanager
def stopped_at_commit(within: str = "", after: bool = False) -> Iterator[None]:
    """Inject and expect a failure just before or after a commit to a path containing `within`."""
    create_file = hadoop.create_file

    def create_file_or_fail(spark, path, text=""):
        should_fail = path.endswith(COMMIT_MARKER) and within in path
        if after or not should_fail:
            create_file(spark, path, text)
        if should_fail:
            raise RuntimeError("planned stop")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="planned stop"
    ):
        patch.setattr(hadoop, "create_file", create_file_or_fail)
        yield
