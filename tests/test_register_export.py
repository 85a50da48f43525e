"""Tests for the register CSV export, which is partitioned by source file."""

from __future__ import annotations

import csv
import io
from pathlib import Path

from duebook.jobs import register as jobs
from duebook.sources import partitioned_csv, register_xml
from duebook.sources.formats import CSV
from tests.support import to_multiset, read_files, write_files


def sources(frame, *files):
    """Build register source files from `(file_id, abns)` pairs."""

    def make_body(abns):
        return "".join(f"<ABR><ABN>{abn}</ABN></ABR>" for abn in abns)

    rows = (
        {"file_id": file_id, "path": f"bulk/{file_id}.xml", "body": make_body(abns)}
        for file_id, abns in files
    )
    return register_xml.from_table(frame("landed_files", *rows))


def abns_by_part(version, file_id):
    files = read_files(f"{version.path('records')}/file_id={file_id}")
    return [
        [int(row["abn"]) for row in csv.DictReader(io.StringIO(text))]
        for _, text in sorted(files.items())
    ]


def test_many_small_files_are_listed_and_read_by_few_tasks(
    spark, frame, out, configure
):
    configure({"spark.sql.files.maxPartitionBytes": "4m"})
    jobs.export_register(
        sources(frame, *((file_id, [file_id]) for file_id in range(300))), out
    )
    records_df = jobs.read_register_export(spark, out)
    assert to_multiset(records_df, "file_id", "abn") == to_multiset(
        (file_id, str(file_id)) for file_id in range(300)
    )
    assert records_df.rdd.getNumPartitions() <= max(
        8, spark.sparkContext.defaultParallelism
    )
    assert not [name for name in records_df.inputFiles() if name.endswith(".csv")]


def test_source_parsed_by_multiple_tasks_produces_one_part_file(frame, out):
    version = jobs.export_register(sources(frame, (1, range(2_000))), out)
    assert len(list(Path(version.path("records"), "file_id=1").iterdir())) == 1
    assert abns_by_part(version, 1) == [list(range(2_000))]


def test_large_source_is_split_into_bounded_part_files(spark, frame, out, monkeypatch):
    monkeypatch.setattr(jobs, "POSITIONS_PER_PART", 2)
    version = jobs.export_register(sources(frame, (1, range(5))), out)
    assert abns_by_part(version, 1) == [[0, 1], [2, 3], [4]]
    assert to_multiset(jobs.read_register_export(spark, out)) == to_multiset(
        version.read("records", CSV)
    )


def test_duplicate_and_null_file_ids_do_not_duplicate_or_drop_records(
    spark, frame, out
):
    for _ in range(2):
        jobs.export_register(
            sources(frame, (1, [7]), (1, [7, 8]), (None, [9]), (2, [])), out
        )
        actual = to_multiset(jobs.read_register_export(spark, out), "file_id", "abn")
        assert actual == to_multiset([(1, "7"), (1, "7"), (1, "8"), (None, "9")])


def test_partitioned_csv_is_compatible_with_spark_csv(spark, tmp_path):
    values = [
        None,
        " 01 ",
        "#a",
        'a,"b"\\',
        '"',
        "\r",
        "a\r\nb\n",
        "\ufeffé\u2028",
        "x" * 200_000,
    ]
    rows = [
        (key, a, b) for key in (None, "-1", "../é =%") for a in values for b in values
    ]
    df = spark.createDataFrame(rows, "key string, a string, b string")
    df.write.partitionBy("key").save(f"{tmp_path}/spark", **CSV)
    indexed_df = df.selectExpr("*", "0 AS part", "0 AS place")
    partitioned_csv.write(indexed_df, f"{tmp_path}/tasks", "key")
    for path in ("spark", "tasks"):
        partitions_df = df.selectExpr("key", f"'{path}' AS path")
        assert to_multiset(
            partitioned_csv.read(partitions_df, str(tmp_path), "key", df.schema)
        ) == to_multiset(rows)
    spark_read_df = spark.read.load(f"{tmp_path}/tasks", schema=df.schema, **CSV)
    assert to_multiset(spark_read_df, *df.columns) == to_multiset(rows)


def test_retried_or_aborted_write_adds_no_rows(spark, tmp_path):
    df = spark.range(3).selectExpr("id", "'a' AS text", "0 AS part", "0 AS place")
    write_files(tmp_path, {"table/id=1/.draft.part": "text\nb\n"})
    for _ in range(2):
        partitioned_csv.write(df, f"{tmp_path}/table", "id")
    partitions_df = df.selectExpr("id", "'table' AS path")
    expected_df = df.select("id", "text")
    assert to_multiset(
        partitioned_csv.read(partitions_df, str(tmp_path), "id", expected_df.schema)
    ) == to_multiset(expected_df)
