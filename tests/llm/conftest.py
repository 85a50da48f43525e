"""Factory fixtures for small test corpora."""

from __future__ import annotations

from collections.abc import Callable, Iterable

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

# Column names that the operators use internally, plus one that needs quoting.
COLLIDING_COLUMN_NAMES = (
    "row size score label text_hash lines runs kept key rate copies group words position value kind"
    " n_tokens bucket piece fold set_id component_id shingles a.b"
).split()


@pytest.fixture(scope="session")
def corpus(spark) -> Callable[[Iterable], DataFrame]:
    """Return a factory that builds documents from (id, text) pairs.

    The factory adds extra columns that must not affect the results.
    """

    def build(rows: Iterable[tuple[int | None, str | None]]) -> DataFrame:
        schema = pa.schema({"doc_id": pa.int64(), "text": pa.string()})
        table = pa.Table.from_pylist(
            [dict(zip(schema.names, row)) for row in rows], schema
        )
        extra_columns = (lit("extra").alias(name) for name in COLLIDING_COLUMN_NAMES)
        return spark.createDataFrame(table).repartition(3).select("*", *extra_columns)

    return build


@pytest.fixture(scope="session")
def labelled(spark) -> Callable[..., DataFrame]:
    """Return a factory that builds a labels DataFrame from (id, label) pairs."""
    return lambda rows, kind="int": spark.createDataFrame(
        list(rows), f"doc_id long, label {kind}"
    )


@pytest.fixture(scope="session")
def chats(spark) -> Callable[[Iterable], DataFrame]:
    """Return a factory that builds turns from (conv_id, turn, role, text) tuples.

    The factory adds extra columns that must not affect the results.
    """

    def build(rows: Iterable[tuple]) -> DataFrame:
        schema = "conv_id long, turn long, role string, text string"
        turns = spark.createDataFrame(list(rows), schema)
        extra_columns = (
            *COLLIDING_COLUMN_NAMES,
            "whole",
            "turns",
            "count",
            "start",
            "cost",
            "formatted",
        )
        return turns.select("*", *(lit("extra").alias(name) for name in extra_columns))

    return build
