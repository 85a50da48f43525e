"""Run Python on executors for work with no Spark built-in, such as file and archive handling."""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

MAX_BATCH_ROWS = 10_000
MAX_BATCH_CHARACTERS = 32_000_000


def register_pickle_by_value(module_name: str) -> None:
    """Serialize a module's functions with their tasks, so executors do not need it installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


register_pickle_by_value(__name__)


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _batch_rows(rows: Iterable[tuple]) -> Iterator[list[tuple]]:
    batch, char_count = [], 0
    for row in rows:
        batch.append(row)
        char_count += sum(len(value) for value in row if isinstance(value, str))
        if len(batch) >= MAX_BATCH_ROWS or char_count >= MAX_BATCH_CHARACTERS:
            yield batch
            batch, char_count = [], 0
    if batch:
        yield batch


def flat_map(
    df: DataFrame, func: Callable[..., Iterable[tuple]], schema: str
) -> DataFrame:
    """Call `func` with the values of each row and return the tuples it yields as a DataFrame.

    Output is streamed in Arrow batches of bounded size, so one input row may yield more data than
    fits in memory.
    """
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for rows in _batch_rows(
            result for row in _iter_rows(batches) for result in func(*row)
        ):
            yield pa.record_batch(
                [list(column) for column in zip(*rows)], schema=arrow_schema
            )

    return df.mapInArrow(process_partition, spark_schema)


def for_each_partition(df: DataFrame, func: Callable[[Iterator[tuple]], None]) -> None:
    """Call `func` on each partition like `foreachPartition`, passing rows as tuples via Arrow."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        func(_iter_rows(batches))
        return iter(())

    df.mapInArrow(process_partition, "unused int").write.format("noop").mode(
        "append"
    ).save()
