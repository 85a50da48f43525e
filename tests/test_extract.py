"""Tests for company extraction and the breadth-first search over record dependencies."""

from __future__ import annotations

import random

import pytest

from duebook.jobs.migration import extract_company
from duebook.plans import lineage
from duebook.plans.reach import compute_bfs_depths
from tests.support import to_multiset, by_key, make_dump_row, make_record


def key(table, columns, target, db="a", side="old"):
    definition = f"foreign key ({columns}) REFERENCES {target}"
    return make_dump_row(
        "foreign_key", table, f"{columns} {target}", definition, side, db
    )


def test_follows_foreign_keys_through_cycles_and_across_companies(frame, out):
    raw_json = '{ "company_id" : 6, "parent": 2, "owner": 404, "boss": 404, "note": 9, "price": 1.0 }'
    rows = [
        *(
            key("partner", column, "partner(id)")
            for column in ("parent", " owner ", "boss")
        ),
        key("partner", "owner", "user (id)"),
        key("partner", "company_id", "res_company(id)"),
        key("partner", "note, parent", "partner(id)"),
        key("partner", "note", "partner(code)"),
        key("partner", "note", "partner(id)", side="new"),
        key("partner", "note", "partner(id)", db="b"),
        *(make_record("res_company", n, {}) for n in (6, 7, 8)),
        *[make_record("partner", 1, raw_json)] * 2,
        make_record(
            "partner", 2, {"company_id": 7, "parent": 3, "owner": "9", "boss": 9.0}
        ),
        make_record(
            "partner", 3, {"company_id": "8", "parent": 2, "owner": 4, "boss": None}
        ),
        # Intentionally malformed JSON.
        make_record("partner", 4, '{"company_id": 6'),
        make_record("partner", 9, {"parent": 1, "owner": 404}),
        make_record("partner", 404, {"company_id": 6}, "new"),
        make_record("partner", 404, {}, db="b"),
    ]
    result = extract_company(frame("db_dumps", *rows), 6, out)
    records_df = result.read("records")
    assert to_multiset(records_df.drop("db_id", "definition")) == to_multiset(
        [
            ("res_company", 6, 0, False, []),
            ("partner", 1, 0, False, ["boss", "owner"]),
            ("partner", 2, 1, True, []),
            ("partner", 3, 2, False, ["owner"]),
            ("res_company", 7, 2, False, []),
        ]
    )
    assert records_df.filter("id = 1").first().definition == raw_json
    assert to_multiset(
        result.read("dangling"), "id", "column_name", "target_table", "target_id"
    ) == to_multiset(
        [
            (1, "boss", "partner", 404),
            (1, "owner", "partner", 404),
            (1, "owner", "user", 404),
            (3, "owner", "partner", 4),
            (3, "owner", "user", 4),
        ]
    )


@pytest.mark.parametrize("block_edges", [25, 100_000])
def test_depths_match_reference_bfs_for_any_block_size(spark, block_edges):
    rng = random.Random(2)
    edges = [
        (rng.randrange(300), rng.choice([7, rng.randrange(300)])) for _ in range(900)
    ]
    edges += [(7, n) for n in range(0, 300, 4)]
    expected, frontier, depth = {}, {1, 2, 999}, 0
    while frontier:
        expected |= dict.fromkeys(frontier, depth)
        frontier, depth = {
            b for a, b in edges if a in frontier
        } - expected.keys(), depth + 1
    seeds_df = spark.createDataFrame([(1,), (1,), (2,), (999,)], "node long")
    edges_df = spark.createDataFrame(edges, "source long, target long")
    depths_df = compute_bfs_depths(seeds_df, edges_df, block_edges)
    assert by_key(depths_df, "node", "depth") == expected


def test_long_chain_does_not_require_one_iteration_per_edge(spark, monkeypatch):
    original_write = lineage._write_scratch
    write_calls = []
    monkeypatch.setattr(
        lineage,
        "_write_scratch",
        lambda *a: write_calls.append(a) or original_write(*a),
    )
    edges_df = spark.range(30_000).selectExpr("id + 1 AS source", "id AS target")
    depths_df = compute_bfs_depths(spark.range(30_000, 30_001).toDF("node"), edges_df)
    assert depths_df.filter("node + depth = 30000").count() == 30_001
    assert len(write_calls) < 40
