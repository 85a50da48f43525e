"""Tests for merge-on-read tables, using a dictionary as the reference model."""

from __future__ import annotations

import random
import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import lit

from duebook.cli import main
from duebook.sources import hadoop
from duebook.sources.layers import COMPACTED_MARKER, count_layers_to_merge
from duebook.sources.outputs import Output
from tests.support import to_multiset, by_key, get_executed_plan, stopped_at_commit


def rows_below(folder) -> int:
    return sum(
        pq.read_metadata(file).num_rows for file in Path(folder).rglob("*.parquet")
    )


def count_scanned_rows(df) -> int:
    """Return the Parquet scan's output row count. Assumes a single scan and no shuffles."""
    df.collect()
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numOutputRows").value()


@pytest.fixture
def output(spark, tmp_path) -> Output:
    return Output(spark, str(tmp_path / "odd [name] {1}"))


@pytest.fixture
def change(spark, output):
    def apply_changes(values, deleted=(), with_action=False):
        upserts_df = spark.createDataFrame(
            list(values.items()) * 2, "id long, value string"
        ).coalesce(1)
        deletes_df = (
            spark.createDataFrame([(key,) for key in deleted], "id long")
            if deleted
            else None
        )
        with output.new_version() as version, version.changing(
            "t", upserts_df, ["id"], with_action
        ) as table:
            table.upsert(upserts_df, deletes_df)
        return version

    return apply_changes


def test_upsert_writes_only_delta_and_read_does_not_shuffle_base_rows(spark, output):
    def upsert(ids_df, value):
        with output.new_version() as version:
            version.upsert(
                "t", ids_df.withColumn("value", lit(value)), ["id"], with_action=True
            )
        return version

    assert upsert(spark.range(200_000), "old").read("t").count() == 200_000
    version = upsert(spark.range(0, 250_000, 250), "new")
    assert rows_below(version.folder) == 1000
    assert to_multiset(
        version.read("t").groupBy("action", "value").count()
    ) == to_multiset(
        [("kept", "old", 199_200), ("replaced", "new", 800), ("inserted", "new", 200)]
    )
    assert "Exchange hashpartitioning" not in get_executed_plan(
        version.read("t").filter("id < 9")
    )


def test_deduplication_and_clustering_share_one_shuffle(spark, output, monkeypatch):
    original_write = DataFrameWriter.parquet
    plans = []

    def write_spy(writer, path):
        plans.append(get_executed_plan(writer._df))
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", write_spy)
    with output.new_version() as version:
        version.upsert(
            "t", spark.range(99).selectExpr("id % 9 AS id", "'a' AS value"), ["id"]
        )
    assert [plan.count("Exchange hashpartitioning") for plan in plans] == [1]


def test_sparse_key_lookup_prunes_buckets(spark, output, configure):
    configure({"spark.sql.shuffle.partitions": "50"})
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    with output.new_version() as version:
        version.upsert(
            "t", spark.range(200_000).withColumn("value", lit("old")), ["id"]
        )
    table = version.layered("t")
    keys_df = spark.range(0, 200_000, 14_000)
    (scan_df,), (predicate,) = table._scans(), table._where_to_look(keys_df)
    assert count_scanned_rows(scan_df.filter(predicate)) <= 15 * 4200
    assert to_multiset(table.lookup(keys_df), "id") == to_multiset(keys_df)


def test_lookup_handles_mixed_bucket_counts_key_types_and_partial_keys(
    spark, output, configure
):
    for partitions, step in (("5", 1), ("13", 2)):
        configure({"spark.sql.shuffle.partitions": partitions})
        upserts_df = spark.range(0, 90, step).selectExpr(
            "string(id % 3) AS db", "id", f"{step} AS step"
        )
        with output.new_version() as version:
            version.upsert("t", upserts_df, ["db", "id"])
    table = version.layered("t")
    keys = [(4, "1"), (7, "1"), (7, "2"), (None, None)]
    keys_df = spark.createDataFrame(keys, "id int, db string")
    expected = to_multiset([("1", 4, 2), ("1", 7, 1)])
    assert to_multiset(table.lookup(keys_df)) == expected
    assert table.lookup(keys_df.select("db")).count() == 60
    assert table.lookup(keys_df.limit(0)).collect() == []
    table.layers[0].facts.clear()
    assert to_multiset(table.lookup(keys_df)) == expected


def test_upserts_and_deletes_match_dict_model_and_all_versions_stay_readable(
    change, output
):
    rng, model, history = random.Random(5), {}, []
    assert change({}).read("t").collect() == []
    for step in range(11):
        keys = rng.sample([None, *range(3000)], 2500 if step == 3 else 40)
        values = {key: rng.choice([f"step {step}", None]) for key in keys}
        deleted = [*rng.sample(sorted(model, key=str), min(len(model), 25)), keys[0]]
        model = {
            key: value for key, value in model.items() if key not in deleted
        } | values
        history.append((change(values, deleted), model))
    for version, expected in history[::2]:
        assert by_key(version.read("t"), "id", "value") == expected

    table = output.current().layered("t")
    assert len(table.layers) <= 6
    keys_df = output.spark.createDataFrame(
        [(None,), *((n,) for n in range(500, 900))], "id long"
    )
    actual = by_key(table.lookup(keys_df), "id", "value")
    assert actual == {
        key: value for key, value in model.items() if key is None or 500 <= key < 900
    }


def test_layer_count_and_write_amplification_grow_logarithmically():
    sizes = [1_000_000]
    rows_rewritten = 0
    max_layers = 0
    for _ in range(10_000):
        if count := count_layers_to_merge(sizes):
            sizes[-count:] = [sum(sizes[-count:])]
            rows_rewritten += sizes[-1]
        sizes.append(1)
        max_layers = max(max_layers, len(sizes))
    assert max_layers <= 16 and rows_rewritten <= 10 * 10_000


def test_compaction_and_expiry_remove_superseded_rows_and_preserve_content(
    change, output
):
    change(dict.fromkeys(range(10), "old"), with_action=True)
    with stopped_at_commit():
        change({3: "lost"})
    version = change({1: "new", 20: "new"}, deleted=[2])
    rows_before = to_multiset(version.read("t"))
    assert (1, "replaced", "new") in rows_before and (3, "kept", "old") in rows_before

    output.compact()
    assert output.expire(keep=2) == [] and output.versions()[0].read("t").count() == 10
    assert output.expire() == []
    assert rows_below(output.root) == 10
    assert output.latest() == version and to_multiset(output.read("t")) == rows_before
    assert by_key(
        change({1: "newer"}).read("t").filter("action != 'kept'"), "id", "action"
    ) == {1: "replaced"}


def test_interrupted_compaction_leaves_table_unchanged(change, output, monkeypatch):
    original_create_file = hadoop.create_file

    def fail_on_compacted_marker(spark, path, text=""):
        if path.endswith(COMPACTED_MARKER):
            raise RuntimeError("planned stop")
        original_create_file(spark, path, text)

    change({1: "old", 2: "old"})
    change({1: "new"})
    monkeypatch.setattr(hadoop, "create_file", fail_on_compacted_marker)
    with pytest.raises(RuntimeError, match="planned stop"):
        output.compact()
    output.expire()
    assert by_key(output.read("t"), "id", "value") == {1: "new", 2: "old"}


def test_layers_written_by_another_run_are_listed_but_not_deleted(
    change, output, out, capsys
):
    change({1: "old", 2: "old"})
    change({1: "new"})
    shutil.copytree(output.root, out)
    assert main(["compact", "--out", out]) == 0
    listed_folders = capsys.readouterr().out.splitlines()
    assert sorted(map(rows_below, listed_folders)) == [1, 2]
    table_df = Output(output.spark, out).read("t")
    assert by_key(table_df, "id", "value") == {1: "new", 2: "old"}
    assert not any(
        folder in file for folder in listed_folders for file in table_df.inputFiles()
    )


def test_table_published_as_full_snapshot_can_be_upserted(spark, change, output):
    output.publish(
        t=spark.createDataFrame([(1, "old"), (2, "old")], "id long, value string")
    )
    assert by_key(change({2: "new"}).read("t"), "id", "value") == {1: "old", 2: "new"}
