from __future__ import annotations

from pathlib import Path
from unittest.mock import Mock

import pytest
from pyarrow import fs
from pyspark.errors import PythonException

from duebook.plans.lineage import (
    CHECKPOINT_SETTING,
    materialize,
    scratch_tables,
    get_shared_folder,
    new_work_folder_path,
)
from duebook.plans.tasks import MAX_BATCH_ROWS, flat_map
from duebook.session import apply_runtime_settings
from duebook.sources.folders import (
    list_folder,
    read_folder,
    write_file_atomically,
    write_folder,
)
from duebook.sources.formats import CSV
from duebook.sources.outputs import ConcurrentRunError, Output, TableWriteSpec
from tests.support import (
    to_multiset,
    by_key,
    read_files,
    stopped_at_commit,
    write_files,
)


def test_readers_see_only_committed_versions(spark, tmp_path):
    output = Output(spark, str(tmp_path / "odd [name] {1}"))
    with pytest.raises(FileNotFoundError):
        output.read("numbers")
    output.publish(numbers=spark.range(1))
    with stopped_at_commit():
        output.publish(numbers=spark.range(10))
    assert output.read("numbers").count() == 1
    output.publish(numbers=spark.range(100))
    assert (
        output.read("numbers").count(),
        output.read_appended("numbers").count(),
    ) == (100, 101)


def test_failed_table_write_prevents_version_commit(spark, out):
    failing_df = spark.range(1).selectExpr("string(raise_error('made up')) AS text")
    with pytest.raises(Exception, match="made up"):
        Output(spark, out).publish(good=spark.range(1), bad=failing_df)
    assert Output(spark, out).latest() is None


def test_commit_fails_if_concurrent_run_commits_first(spark, out):
    output = Output(spark, out)
    with pytest.raises(ConcurrentRunError), output.new_version():
        committed_version = output.publish(numbers=spark.range(1))
    assert output.versions() == [committed_version]


def test_partitioned_tables_preserve_schema_even_when_empty(spark, out):
    df = spark.createDataFrame([("007", 1)], "code string, n int")
    dfs_by_name = {"full": df, "empty": df.limit(0)}
    version = Output(spark, out).publish(
        **{k: TableWriteSpec(v, partition_by=["code"]) for k, v in dfs_by_name.items()}
    )
    assert version.read("full").collect() == df.collect()
    assert version.read("empty").dtypes == df.dtypes


def test_csv_round_trips_with_and_without_partitioning(spark, out):
    whitespace = [" a ", " ", "\t"]
    line_breaks = ["a\nb", "a\r\nb", "\r"]
    special_chars = ["a,b", '"', '""', 'a"b', "\\", '\\"', "#a"]
    values = [*whitespace, *line_breaks, *special_chars, "印刷", "007", "null", None]
    rows = [(value, value, i % 3 - 1) for i, value in enumerate(values)]
    df = spark.createDataFrame(rows, ["a", "b", "key"])
    with Output(spark, out).new_version() as version:
        version.write("whole", df, CSV)
        version.write("by_key", df, CSV, partition_by=["key"])
    assert (
        to_multiset(version.read("whole", CSV))
        == to_multiset(version.read("by_key", CSV))
        == to_multiset(rows)
    )


def test_folder_contents_round_trip(spark, out):
    files = {
        "_hidden/.a b%20+é.txt": "line\r\n",
        "empty.txt": "",
        "plain.gz": "not compressed",
    }
    write_folder(spark.createDataFrame(list(files.items()), ["path", "body"]), out)
    assert read_files(out) == files
    assert by_key(read_folder(spark, out), "path", "body") == {**files, "_hidden": None}


def test_list_folder_supports_dots_in_path(spark, tmp_path):
    folder = tmp_path / "feed.v2"
    folder.mkdir()
    (folder / "a.json").write_text("{}")
    assert to_multiset(list_folder(spark, str(folder)), "path") == to_multiset(
        [("a.json",)]
    )


def test_interrupted_overwrite_leaves_existing_file_intact(tmp_path):
    def fail_mid_write(path, **_):
        Path(path).write_bytes(b"<req")
        raise OSError("planned stop")

    target_path = str(tmp_path / "request.xml")
    failing_fs = Mock(wraps=fs.LocalFileSystem())
    failing_fs.open_output_stream = fail_mid_write
    write_file_atomically(fs.LocalFileSystem(), target_path, b"<request/>")
    with pytest.raises(OSError, match="planned stop"):
        write_file_atomically(failing_fs, target_path, b"<request/>")
    assert read_files(tmp_path) == {"request.xml": "<request/>"}


def test_listing_is_parallelized_under_single_top_level_folder(spark, tmp_path):
    files = {f"top/only/{n}/deeper/{n}.txt": "x" for n in range(40)}
    listing_df = list_folder(spark, write_files(tmp_path, files), entries_per_walk=5)
    assert to_multiset(listing_df, "path") == to_multiset(
        (str(p.relative_to(tmp_path)),) for p in tmp_path.rglob("*")
    )
    assert (
        listing_df.filter("NOT is_dir")
        .selectExpr("input_file_name()")
        .distinct()
        .count()
        > 3
    )


def test_upsert_writes_only_incoming_rows(spark, out):
    def upsert(*rows):
        with Output(spark, out).new_version() as version:
            version.upsert(
                "t", spark.createDataFrame(rows, "id long, value string"), ["id"]
            )
        return version

    assert upsert().read("t").collect() == []
    upsert(*((n, "old") for n in range(50)))
    version = upsert((7, "new"))
    assert spark.read.parquet(version.path("t/layer-*")).count() == 1
    assert by_key(version.read("t"), "id", "value") == dict.fromkeys(
        range(50), "old"
    ) | {7: "new"}


def test_scratch_tables_cleans_up_only_its_own_tables_on_exit(spark):
    checkpoint_dir = Path(spark.conf.get(CHECKPOINT_SETTING))
    existing_paths = set(checkpoint_dir.iterdir())
    with scratch_tables(spark) as materialize_scratch:
        result_df = materialize(materialize_scratch(spark.range(3)))
    assert len(set(checkpoint_dir.iterdir()) ^ existing_paths) == 1
    assert result_df.count() == 3


def test_write_folder_rejects_path_traversal(spark, tmp_path, out):
    with pytest.raises(PythonException, match="leads out"):
        write_folder(
            spark.createDataFrame([("a/../../escape", "x")], ["path", "body"]), out
        )
    assert not (tmp_path / "escape").exists()


def test_flat_map_expands_one_row_into_multiple_batches(spark):
    row_count = 2 * MAX_BATCH_ROWS + 1
    expanded_df = flat_map(
        spark.range(row_count, row_count + 1),
        lambda n: ((i,) for i in range(n)),
        "i long",
    )
    assert expanded_df.distinct().count() == row_count


def test_intermediate_results_use_configured_checkpoint_dir(spark):
    checkpoint_dir = Path(spark.conf.get(CHECKPOINT_SETTING))
    assert Path(new_work_folder_path(spark, "job")).parent == checkpoint_dir
    existing_paths = set(checkpoint_dir.glob("scratch-*"))
    materialized_df = materialize(spark.range(3))
    assert (
        set(checkpoint_dir.glob("scratch-*")) - existing_paths
        and materialized_df.count() == 3
    )


@pytest.mark.parametrize(
    "master", ["yarn", "spark://localhost:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_without_checkpoint_dir_raises(master):
    mock_spark = Mock()
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    mock_spark.sparkContext.master = master
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_shared_folder(mock_spark)


def test_runtime_settings_do_not_override_user_config(spark, configure):
    configure({"spark.sql.adaptive.forceOptimizeSkewedJoin": "false"})
    assert (
        apply_runtime_settings(spark).conf.get(
            "spark.sql.adaptive.forceOptimizeSkewedJoin"
        )
        == "false"
    )
