from __future__ import annotations

import json
from decimal import Decimal
from pathlib import Path

import pytest

from duebook.jobs.migration import (
    SpecError,
    migrate_by_catalog,
    migrate_databases,
    get_table_output,
    upsert_records,
)
from duebook.operators import migration
from duebook.operators.records import OLD, definition_to_cells, select_side_records
from duebook.plans.keyed import upsert_by_key
from duebook.sources.outputs import Output
from duebook.sources.specs import read_spec_files, read_spec_lines
from tests.support import (
    to_multiset,
    by_key,
    make_dump_row,
    make_record,
    stopped_at_commit,
    write_files,
)

M2M_RELATION = {
    "relation_table": "account_company",
    "relation_local_key": "account_id",
    "relation_target_key": "company_id",
    "ref_table": "company",
}
SPECS = {
    "account": {
        "normal_mapping": {"name": "label"},
        "convert_m2o_to_m2m": {"company_id": M2M_RELATION},
    },
    "partner": {"normal_mapping": {"name": "name"}, "filter_by_company": True},
}
ROWS = [
    make_record("account", 1, {"name": "Cash", "company_id": 6}),
    make_record("account", 2, {"name": "Bank", "company_id": 7}),
    make_record("account", 2, {"label": "Seed", "colour": "red"}, "new"),
    make_record("account", 30, {"label": "Kept"}, "new"),
    make_record("partner", 1, {"name": "Ours", "company_id": 6}),
    make_record("partner", 2, {"name": "Theirs", "company_id": 7}),
    # Synthetic malformed records.
    make_record("partner", 3, '{"company_id": 6, "name": "Cut'),
    make_record("partner", "four", {"company_id": 6}),
]


def make_spec_table(spark, specs):
    rows = [(table, json.dumps(spec)) for table, spec in specs.items()]
    return spark.createDataFrame(rows, "table_name string, spec string").coalesce(1)


def parse_definitions(records_df):
    definitions = by_key(records_df, "id", "definition")
    return {
        key: json.loads(text, parse_float=Decimal) for key, text in definitions.items()
    }


def test_mapping_applies_renames_and_defaults_preserving_types_and_precision(
    spark, frame
):
    spec = {
        "normal_mapping": {
            "a": "b",
            "b": "a",
            "gone": "gone",
            "kind": "kind",
            "id": "old_id",
        },
        "many2one_mapping": {"parent_id": {}},
        "default_field_mapping": {"kind": None, "active": True, "id": 0},
    }
    definition = '{"a":12345678901234567.89,"b":{"x": [1, null]},"kind":"old","parent_id":3,"z":1}'
    source_df = select_side_records(
        frame(
            "db_dumps", make_record("t", 5, definition), make_record("unmapped", 6, {})
        ),
        OLD,
    )
    migrated_df = migration.migrate_rows(
        source_df, migration.parse_specs(make_spec_table(spark, {"t": spec}))
    )
    assert parse_definitions(migrated_df) == {
        5: {
            "a": {"x": [1, None]},
            "b": Decimal("12345678901234567.89"),
            "active": True,
            "gone": None,
            "kind": None,
            "old_id": 5,
            "parent_id": 3,
        }
    }
    assert definition_to_cells(migrated_df).first().cells[:4] == [
        ("a", '{"x":[1,null]}'),
        ("active", "true"),
        ("b", "12345678901234567.89"),
        ("gone", None),
    ]


def test_bridge_rows_skip_non_integer_keys_and_apply_id_map(spark, frame):
    company_ids = [6, 7, None, "8", 1.5, True]
    rows = [
        make_record("account", key, {"company_id": value})
        for key, value in enumerate(company_ids)
    ]
    id_map_df = spark.createDataFrame(
        [("a", "company", 7, 70)], ["db_id", "table_name", "id", "new_id"]
    )
    rules_df = migration.parse_specs(make_spec_table(spark, SPECS))
    bridges_df = migration.build_bridge_rows(
        select_side_records(frame("db_dumps", *rows), OLD), rules_df, id_map=id_map_df
    )
    assert by_key(bridges_df, "local_id", "target_id") == {0: 6, 1: 70}


def test_upsert_overwrites_all_columns_of_matched_rows(spark):
    existing_df = spark.createDataFrame(
        [(1, "a", "x"), (2, "b", "y")], ["id", "name", "extra"]
    )
    incoming_df = spark.createDataFrame([(2, None), (3, "c"), (3, "c")], ["id", "name"])
    assert to_multiset(upsert_by_key(existing_df, incoming_df, ["id"])) == to_multiset(
        [(1, "kept", "a", "x"), (2, "replaced", None, None), (3, "inserted", "c", None)]
    )


def test_upserts_are_idempotent_and_atomic(spark, frame, out):
    def make_batch(*keys, value):
        return select_side_records(
            frame("db_dumps", *(make_record("t", key, {"v": value}) for key in keys)),
            OLD,
        )

    upsert_records(make_batch(1, 2, value="old"), out)
    with stopped_at_commit():
        upsert_records(make_batch(2, 3, value="new"), out)
    assert parse_definitions(Output(spark, out).read("records")) == {
        1: {"v": "old"},
        2: {"v": "old"},
    }
    for _ in range(2):
        records_df = upsert_records(make_batch(2, 3, value="new"), out).read("records")
        assert parse_definitions(records_df) == {
            1: {"v": "old"},
            2: {"v": "new"},
            3: {"v": "new"},
        }


def test_rerun_resumes_interrupted_migration(spark, frame, out):
    args = (frame("db_dumps", *ROWS), make_spec_table(spark, SPECS), out, 6)
    with stopped_at_commit(within="table-partner"):
        migrate_databases(*args, run_id="july")
    assert get_table_output(spark, out, "partner").latest() is None

    versions = migrate_databases(*args, run_id="july")
    assert get_table_output(spark, out, "account").versions() == [versions["account"]]
    assert parse_definitions(versions["partner"].read("records")) == {
        1: {"name": "Ours"}
    }
    assert to_multiset(versions["partner"].read("malformed"), "name") == to_multiset(
        [("3",), ("four",)]
    )
    account_version = versions["account"]
    assert parse_definitions(account_version.read("records")) == {
        1: {"label": "Cash"},
        2: {"label": "Bank"},
        30: {"label": "Kept"},
    }
    assert to_multiset(account_version.read("report")) == to_multiset(
        [("a", "account", 1, 1, 1)]
    )
    assert by_key(
        account_version.read("sequences"), "sequence_name", "restart_value"
    ) == {"account_id_seq": 31}


def test_incremental_migration_replaces_bridge_rows_of_incoming_records(
    spark, frame, out
):
    specs_df = make_spec_table(spark, SPECS)
    migrate_databases(frame("db_dumps", *ROWS), specs_df, out, tables=["account"])
    updates_df = frame(
        "db_dumps", make_record("account", 2, {"name": "Bank", "company_id": 8})
    )
    (account_version,) = migrate_databases(
        updates_df, specs_df, out, tables=["account"]
    ).values()
    assert by_key(account_version.read("bridges"), "local_id", "target_id") == {
        1: 6,
        2: 8,
    }
    assert by_key(account_version.read("records"), "id", "action") == {
        1: "kept",
        2: "replaced",
        30: "kept",
    }


def test_invalid_specs_fail_migration_before_any_write(spark, frame, tmp_path, out):
    invalid_spec = {
        "normal_mapping": ["name"],
        "filter_by_company": "yes",
        "convert_m2o_to_m2m": {"a": {}},
    }
    files = {
        "account.json": json.dumps(SPECS["account"]),
        "partner.json": json.dumps(invalid_spec),
        "user.json": "{",
    }
    specs_df = read_spec_files(spark, write_files(tmp_path / "specs", files))
    with pytest.raises(SpecError) as exc_info:
        migrate_databases(
            frame("db_dumps", *ROWS),
            specs_df,
            out,
            tables=["account", "partner", "user"],
        )
    assert str(exc_info.value) == (
        "partner has a bad normal_mapping, filter_by_company, convert_m2o_to_m2m;"
        " user has no valid spec"
    )
    assert not Path(out).exists()


def test_placeholder_for_non_text_column_rejects_only_affected_table(frame, out):
    rows = []
    for db, new_type in (("a", "text"), ("b", "date")):
        rows += [
            make_dump_row("column", "t", "name", "text", side, db)
            for side in ("old", "new")
        ]
        rows += [
            make_dump_row("column", "t", "since", new_type, "new", db, is_nullable="NO")
        ]
        rows += [make_record("t", 1, {"name": "x"}, db=db)]
    version = migrate_by_catalog(frame("db_dumps", *rows), out, ["t"])
    assert by_key(
        definition_to_cells(version.read("records")), "db_id", "status", "cells"
    ) == {
        "a": ("migrated", [("name", "x"), ("since", "")]),
        "b": ("rejected", None),
    }
    assert to_multiset(version.read("rejected")) == to_multiset([("b", "t", ["since"])])

    generated_specs_df = read_spec_lines(version.spark, version.path("specs"))
    with pytest.raises(SpecError, match="t has a bad default for since"):
        migrate_databases(frame("db_dumps", *rows), generated_specs_df, out)


def test_migration_paginates_over_tables(spark, frame, out, monkeypatch):
    monkeypatch.setattr("duebook.jobs.migration.TABLES_PER_PAGE", 1)
    spec_rows = [(table, json.dumps(spec)) for table, spec in SPECS.items()]
    specs_df = spark.createDataFrame(spec_rows, ["table_name", "spec"])
    versions = migrate_databases(frame("db_dumps", *ROWS), specs_df, out, company_id=6)
    counts = {
        table: version.read("records").count() for table, version in versions.items()
    }
    assert counts == {"account": 3, "partner": 1}


def test_company_filter_matches_only_top_level_company_id(spark, frame):
    definitions = {
        1: '{"company_id" :\n 6 }',
        2: '{"company\\u005fid":6,"name":"Escaped"}',
        3: '{"company_id":7,"company_id":6}',
        4: '{"company_id":7,"parent_id":6}',
        5: '{"company_id":66}',
        6: '{"company_id":-6}',
        7: '{"company_id":"6","props":{"company_id":6}}',
    }
    dumps_df = frame(
        "db_dumps",
        *(make_record("partner", key, text) for key, text in definitions.items()),
    )
    rules_df = migration.parse_specs(make_spec_table(spark, SPECS))
    assert set(
        parse_definitions(
            migration.migrate_rows(select_side_records(dumps_df, OLD), rules_df, 6)
        )
    ) == {1, 2, 3}


def test_parse_specs_reports_each_malformed_section(spark):
    invalid_sections = [
        ("normal_mapping", ["a"]),
        ("normal_mapping", {"a": 1}),
        ("normal_mapping", {"a": None}),
        ("many2one_mapping", {"a": "b"}),
        ("many2one_mapping", {"a": [{}]}),
        ("default_field_mapping", "OBJECT"),
        ("filter_by_company", "true"),
        ("convert_m2o_to_m2m", {"a": {"relation_table": "b"}}),
    ]
    valid_specs = {
        **SPECS,
        "sparse": {"normal_mapping": None, "many2one_mapping": {"a": {}}},
    }
    invalid_specs = {
        f"t{n}": dict([section]) for n, section in enumerate(invalid_sections)
    }
    rules_df = migration.parse_specs(
        make_spec_table(spark, valid_specs | invalid_specs)
    )
    expected = {
        table: list(invalid_specs.get(table, ()))
        for table in valid_specs | invalid_specs
    }
    assert by_key(rules_df, "table_name", "problems") == expected
