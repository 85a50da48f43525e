"""Tests that the index of processed keys behaves like a set."""

from __future__ import annotations

import pytest

from duebook.sources import key_index
from duebook.sources.outputs import Output
from tests.support import to_multiset, stopped_at_commit


@pytest.fixture
def paths(spark):
    return lambda *range_args: spark.range(*range_args).selectExpr(
        "format_string('é/%06d', id) AS path"
    )


@pytest.fixture
def add(spark, out):
    def add_keys(df, load_history=None):
        with (
            Output(spark, out).new_version() as version,
            version.indexing("handled", *df.dtypes[0], load_history) as index,
        ):
            index.add(df)
        return version.layered("handled")

    return add_keys


@pytest.fixture
def opened(monkeypatch):
    """Record the segment number and kind of each index table that is opened."""
    original_table = key_index.KeyIndex._table
    opened_tables = []

    def table_spy(index, folder, schema):
        segment, _, kind = folder.rpartition("/")
        segments = [index.location(layer) for layer in index.layers]
        opened_tables.extend(
            (i, kind) for i, location in enumerate(segments) if location == segment
        )
        return original_table(index, folder, schema)

    monkeypatch.setattr(key_index.KeyIndex, "_table", table_spy)
    return opened_tables


def test_small_lookup_opens_only_candidate_segments(paths, add, opened):
    add(paths(0, 40_000, 2))
    index = add(paths(40_000, 60_000, 2))

    assert index.unseen(paths(60_000, 60_050)).count() == 50 and not opened
    assert index.unseen(paths(1, 60_000, 600)).count() == 100
    assert opened == [(0, "filter"), (1, "filter")]
    opened.clear()
    assert to_multiset(index.unseen(paths(39_997, 40_004, 3))) == to_multiset(
        [("é/039997",), ("é/040003",)]
    )
    assert opened == [(0, "filter"), (1, "filter"), (1, "paths")]


@pytest.mark.parametrize("paths_per_block", [16, 10_000])
def test_no_path_is_lost_or_duplicated_by_merges_failed_commits_or_saturated_filter(
    paths, add, monkeypatch, paths_per_block
):
    monkeypatch.setattr(key_index, "KEYS_PER_BLOCK", paths_per_block)
    assert add(paths(0)).unseen(paths(3)).count() == 3
    with stopped_at_commit():
        add(paths(7, 4000, 8))
    for remainder in range(5):
        index = add(paths(remainder, 4000, 8))
    assert len(index.layers) < 6
    assert index.read().count() == index.read().distinct().count() == 2500
    expected = [(f"é/{n:06d}",) for n in range(4010) if n % 8 >= 5 or n >= 4000]
    assert to_multiset(index.unseen(paths(4010))) == to_multiset(expected)
    assert index.unseen(paths(0)).collect() == []


@pytest.mark.parametrize("key", ["id - 300", "unhex(sha2(string(id), 256))"])
def test_indexes_integer_and_binary_keys_and_treats_null_as_unseen(spark, add, key):
    def make_keys(*range_args):
        return spark.range(*range_args).selectExpr(
            f"if(id = 30, NULL, {key}) AS key", "id AS block"
        )

    add(make_keys(0, 600, 3))
    index = add(make_keys(1, 600, 3))
    expected = [(n,) for n in range(610) if n % 3 == 2 or n >= 600 or n == 30]
    assert to_multiset(index.unseen(make_keys(610)), "block") == to_multiset(expected)
    assert index.seen(make_keys(6).union(make_keys(6))).count() == 4


def test_matches_narrower_integer_keys_and_rejects_unsupported_types(spark, add):
    with pytest.raises(ValueError, match="not double"):
        add(spark.range(3).selectExpr("double(id) AS id"))
    index = add(spark.range(100))
    assert to_multiset(
        index.unseen(spark.range(98, 101).selectExpr("int(id) AS id"))
    ) == to_multiset([(100,)])


def test_missing_index_is_backfilled_from_history_once(spark, out, add):
    Output(spark, out).publish(ledger=spark.range(5).union(spark.range(5)))
    add(spark.range(5, 7), lambda: Output(spark, out).read("ledger"))
    index = add(spark.range(7, 8), lambda: pytest.fail("The history was read again."))
    assert to_multiset(index.read()) == to_multiset((n,) for n in range(8))
