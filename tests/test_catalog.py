from __future__ import annotations

import json

from duebook.jobs.catalog import compare_schemas, snapshot_catalogs
from duebook.operators import catalog, relationships
from duebook.operators.mapping import generate_specs, summarize_specs
from duebook.sources.specs import read_spec_lines
from tests.support import to_multiset, by_key, make_dump_row, make_record


def columns(table, side, **column_types):
    return [
        make_dump_row("column", table, name, data_type, side)
        for name, data_type in column_types.items()
    ]


def key(table, name, fk_columns, target, side="new"):
    return make_dump_row(
        "foreign_key",
        table,
        name,
        f"FOREIGN KEY ({fk_columns}) REFERENCES {target}",
        side,
    )


SHOP_CATALOG = [
    *columns(
        "sale_order", "old", id="integer", note="text", fax="text", buyer_id="integer"
    ),
    *columns("sale_order", "new", id="integer", note="jsonb", buyer_id="integer"),
    make_dump_row("column", "sale_order", "kind", "text", "new", is_nullable="NO"),
    key("sale_order", "fk_buyer", "buyer_id", "buyer(id) ON DELETE CASCADE"),
    *columns("buyer", "old", id="integer", old_erp_id="integer"),
    *columns("buyer", "new", id="integer"),
    *columns("legacy", "old", id="integer"),
    *columns("fresh", "new", id="integer"),
    make_dump_row("index", "buyer", "only_index", "CREATE INDEX", "old"),
    make_dump_row("sequence", None, "counter", "START 1", "old"),
    make_dump_row("sequence", None, "counter", "START 9", "new"),
    make_dump_row("view", None, "totals", None, "old"),
    make_dump_row("view", None, "totals", "SELECT 1", "new"),
    make_record("ir_model", 1, {"model": "sale.order"}, "new"),
    make_record(
        "ir_model_data", 1, {"model": "ir.model", "res_id": 1, "module": "stock"}, "new"
    ),
    make_record(
        "ir_model_data", 2, {"model": "ir.model", "res_id": 1, "module": "sale"}, "new"
    ),
    make_record(
        "ir_model_data", 3, {"model": "ir.rule", "res_id": 1, "module": "base"}, "new"
    ),
]


def test_schema_diff_reports_each_change_type_once(frame, out):
    report = compare_schemas(frame("db_dumps", *SHOP_CATALOG, *SHOP_CATALOG), out)
    assert set(by_key(report.read("summary"), "category", "table_count").values()) == {
        1
    }
    assert by_key(report.read("tables"), "table_name", "status", "module") == {
        "sale_order": ("Modified", "sale"),
        "legacy": ("Removed", "unknown"),
        "fresh": ("Added", "unknown"),
    }
    assert by_key(report.read("field_changes"), "field_name", "status", "details") == {
        "note": ("Changed", "Changed from text to jsonb"),
        "fax": ("Removed", "Type: text"),
        "kind": ("Added", "Type: text"),
        "fk_buyer": ("Added", "Many-to-One Relationship → References buyer(id)"),
    }
    changes = by_key(report.read("object_changes"), "name", "status")
    assert changes == {"only_index": "Removed", "totals": "Modified"}
    assert report.read("relationships").count() == 2

    specs = by_key(
        read_spec_lines(report.spark, report.path("specs")), "table_name", "spec"
    )
    assert specs.keys() == {"sale_order", "buyer"}
    spec = json.loads(specs["sale_order"])
    assert spec["module"] == "sale"
    assert spec["changed_fields"] == {"note": {"old_type": "text", "new_type": "jsonb"}}
    assert spec["added_fields"] == {"kind": {"data_type": "text", "not_null": True}}
    assert spec["default_field_mapping"] == {"kind": ""}
    assert spec["normal_mapping"] == {"id": "id", "note": "note"}
    assert spec["many2one_mapping"]["buyer_id"]["referenced_table"] == "buyer"


def test_snapshot_deduplicates_columns_and_objects(frame, out):
    snapshot = snapshot_catalogs(frame("db_dumps", *SHOP_CATALOG, *SHOP_CATALOG), out)
    assert (snapshot.read("columns").count(), snapshot.read("objects").count()) == (
        13,
        6,
    )
    assert ("a", "new", "sale_order", "sale", 4, 0, 1, 0) in to_multiset(
        snapshot.read("tables")
    )


def test_bridge_table_detection_handles_composite_and_truncated_foreign_keys(frame):
    dumps = frame(
        "db_dumps",
        key("link", "b", "y", "second(id)"),
        make_dump_row(
            "foreign_key",
            "link",
            "a",
            "foreign key ( p ,q ) references first (m,n)",
            "new",
        ),
        key("half", "a", "x", "first(id)"),
        key("half", "b", "y", ""),
    )
    assert to_multiset(
        relationships.build_relationship_graph(dumps).drop("db_id")
    ) == to_multiset(
        [
            ("Many-to-One", "link", "p, q", "first", "m,n", None),
            ("Many-to-One", "link", "y", "second", "id", None),
            ("Many-to-Many", "first", "N/A", "second", "N/A", "link"),
            ("Many-to-One", "half", "x", "first", "id", None),
        ]
    )


def test_specs_handle_foreign_keys_with_shared_columns_and_targets(frame):
    dumps = frame(
        "db_dumps",
        *columns("item", "old", a="integer"),
        *columns("item", "new", a="BIGINT", code="text"),
        key("item", "k1", "a", "parent(id)"),
        key("item", "k2", "a, code, a", "parent(id, code)"),
        key("item", "k3", "unlisted, old_erp_id", "other(id, old_erp_id)"),
        *(
            row
            for side in ("old", "new")
            for row in columns("shell", side, old_erp_id="integer")
        ),
    )
    sections = ["normal_mapping", "many2one_mapping", "one2many_mapping"]
    assert by_key(summarize_specs(generate_specs(dumps)), "table_name", *sections) == {
        "item": (["code", "unlisted"], ["a"], ["other_to_item", "parent_to_item"]),
        "shell": ([], [], []),
    }


def test_high_water_mark_compares_ids_numerically_and_ignores_invalid_records(frame):
    rows = [
        make_record("full", record_id, {})
        for record_id in (9, 10, "11.0", " 12", "x", 10**20)
    ]
    rows += [
        make_record("full", 50, "[]"),
        make_record("full", 51, "{} junk"),
        make_record("full", 52, None),
    ]
    id_columns = [
        *columns("full", "old", id="integer"),
        *columns("empty", "old", id="integer"),
    ]
    high_water_marks = catalog.id_high_water_marks(
        frame("db_dumps", *rows, *id_columns)
    )
    assert by_key(high_water_marks, "table_name", "restart_value", "next_id") == {
        "full": (11, 12),
        "empty": (1, 2),
    }
