"""Read and write CSV files with headers, partitioned by a high-cardinality key.

The layout and dialect match Spark's `partitionBy` with `formats.CSV`, so the built-in reader can
read the output. However, Spark's writer creates and commits every partition folder through Hadoop,
which costs far more than writing a few rows, and its reader keeps the full file listing on the
driver. Here, each task writes, lists and reads its own partition folders instead.
"""

from __future__ import annotations

import csv
import io
import re
from collections.abc import Iterator
from itertools import chain, groupby, islice
from operator import itemgetter

from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, lit, struct, to_csv
from pyspark.sql.types import StructType

from duebook.plans.lineage import spread
from duebook.plans.tasks import flat_map, for_each_partition, register_pickle_by_value
from duebook.sources.folders import inside, resolve_file_system, write_file_atomically
from duebook.sources.formats import CSV

register_pickle_by_value(__name__)

# Match Spark's encoding of partition values in folder names.
_ESCAPE_PATTERN = re.compile(r"""[\x00-\x1f\x7f"#%'*/:=?\\{\[\]^]""")
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def _format_partition_dir(key: str, value: str | None) -> str:
    escaped = _ESCAPE_PATTERN.sub(
        lambda match: f"%{ord(match[0]):02X}", value or _HIVE_DEFAULT_PARTITION
    )
    return f"{key}={escaped}"


def write(df: DataFrame, folder: str, key: str) -> None:
    """Write one file per `key` value and `part` number to a new folder, sorting rows by `place`.

    The files contain all remaining columns, which must be strings. Each file is streamed by a
    single task and has a deterministic name, so task retries are idempotent.
    """
    file_system, root = resolve_file_system(df.sparkSession, folder)
    file_system.create_dir(root)
    columns = df.drop(key, "part", "place").columns
    header_buffer = io.StringIO()
    csv.writer(header_buffer, lineterminator=CSV["lineSep"]).writerow(columns)
    header = header_buffer.getvalue().encode()

    def write_part_files(rows: Iterator[tuple]) -> None:
        for (value, part), part_rows in groupby(rows, itemgetter(0, 1)):
            partition_dir = inside(root, _format_partition_dir(key, value))
            file_system.create_dir(partition_dir)
            content = chain([header], map(itemgetter(2), part_rows))
            write_file_atomically(
                file_system, f"{partition_dir}/part-{part:010d}.csv", content
            )

    line = concat(to_csv(struct(*columns), CSV), lit(CSV["lineSep"])).cast("binary")
    lines_df = df.select(key, "part", "place", line.alias("line"))
    sorted_df = spread(lines_df, key, "part").sortWithinPartitions(key, "part", "place")
    for_each_partition(
        sorted_df.select(col(key).cast("string"), "part", "line"), write_part_files
    )


def read(
    requests_df: DataFrame, folder: str, key: str, schema: StructType
) -> DataFrame:
    """Read the requested partitions, each given by a `key` value and a table `path` under `folder`.

    Requests are deduplicated, and a missing partition yields no rows. Empty fields become null.
    """
    file_system, root = resolve_file_system(requests_df.sparkSession, folder)

    def read_part_files(path: str, value: str | None) -> Iterator[tuple]:
        csv.field_size_limit(2**31 - 1)
        partition_dir = inside(root, f"{path}/{_format_partition_dir(key, value)}")
        for part in file_system.get_file_info(
            fs.FileSelector(partition_dir, allow_not_found=True)
        ):
            if part.base_name.startswith((".", "_")):
                continue
            with file_system.open_input_file(part.path) as file:
                records = csv.reader(io.TextIOWrapper(file, "utf-8", newline=""))
                for fields in islice(records, 1, None):
                    yield value, *[field or None for field in fields]

    partitions_df = spread(
        requests_df.select("path", col(key).cast("string")), key
    ).distinct()
    string_schema = ", ".join(
        f"`{name}` string" for name in dict.fromkeys([key, *schema.names])
    )
    df = flat_map(partitions_df, read_part_files, string_schema)
    return df.withColumn(key, col(key).cast(schema[key].dataType)).select(*schema.names)
