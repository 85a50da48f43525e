from __future__ import annotations

import json

from pyspark.sql.functions import col

from duebook.functions import json_text
from duebook.jobs.upgrade import (
    clean_tables,
    rewrite_definitions,
    upgrade_accounts,
    upgrade_databases,
)
from duebook.operators import upgrade, views
from duebook.operators.lookups import Lookup, lookup_records
from duebook.operators.records import OLD, field, select_side_records, text_field
from duebook.sources.outputs import Output
from tests.support import (
    to_multiset,
    by_key,
    make_dump_row,
    make_record,
    stopped_at_commit,
)


def parse_definitions(records_df, key_column="id"):
    return {
        key: json.loads(text)
        for key, text in by_key(records_df, key_column, "definition").items()
    }


def stored_views(frame, *definitions):
    rows = (
        make_record(views.VIEW_TABLE, view_id, view)
        for view_id, view in enumerate(definitions, 1)
    )
    return select_side_records(frame("db_dumps", *rows), OLD)


def test_rules_apply_in_order_and_preserve_other_columns(frame, out):
    markup = '<tree a="1"><subtree></tree>'
    dumps_df = frame(
        "db_dumps",
        make_record("ir_act_window_view", 1, {"view_mode": "tree,form"}),
        make_record("ir_act_window", 2, {"view_mode": "tree,street", "name": "tree"}),
        make_record(
            "ir_ui_view",
            3,
            {"arch_db": {"en_US": markup}, "arch_prev": markup, "priority": 16},
        ),
        make_record("other", 4, {"view_mode": "tree"}),
    )
    assert parse_definitions(rewrite_definitions(dumps_df, out).read("records")) == {
        1: {"view_mode": "tree,form"},
        2: {"view_mode": "list,slistt", "name": "tree"},
        3: {
            "arch_db": {"en_US": '<list a="1"><sublist></list>'},
            "arch_prev": '<tree a="1"><sublist></list>',
            "priority": 16,
        },
    }


def test_cleanup_covers_records_and_catalog_and_is_idempotent(frame, out):
    bridge_table = "employee_category_rel"
    name_to_delete = upgrade.UPGRADE_CLEANUP.deletions[0].value
    column_types = {"emp_id": "integer", "employee_id": "text", "old_erp_id": "integer"}
    dumps_df = frame(
        "db_dumps",
        make_record(bridge_table, 1, {"emp_id": 4, "old_erp_id": 9}),
        make_record(bridge_table, 2, {"emp_id": None, "employee_id": 5}),
        make_record("other", 3, {"emp_id": 4, "name": name_to_delete}),
        make_record("res_lang", 4, {"name": name_to_delete}),
        make_record("res_lang", 5, {"name": None}),
        *(
            make_dump_row("column", bridge_table, name, data_type, "old")
            for name, data_type in column_types.items()
        ),
    )
    version = clean_tables(dumps_df, out)
    assert parse_definitions(version.read("records")) == {
        1: {"employee_id": 4},
        2: {"employee_id": None},
        3: {"emp_id": 4, "name": name_to_delete},
        5: {"name": None},
    }
    assert by_key(version.read("columns"), "column_name", "data_type") == {
        "employee_id": "integer"
    }
    assert to_multiset(upgrade.clean_records(version.read("records"))) == to_multiset(
        version.read("records")
    )


def test_account_upgrade_migrates_code_and_company_columns(frame, out):
    company_account = make_record(
        "account_account",
        1,
        {"code": "00040", "company_id": 6, "name": {"en_US": "Cash"}},
    )
    version = upgrade_accounts(
        frame(
            "db_dumps",
            company_account,
            company_account,
            make_record("account_account", 2, {}),
        ),
        out,
    )
    assert parse_definitions(version.read("accounts"), "account_id") == {
        1: {"name": {"en_US": "Cash"}, "code_store": {"6": "00040"}},
        2: {"code_store": {"old_code": None}},
    }
    assert to_multiset(version.read("account_companies")) == to_multiset([("a", 1, 6)])


def test_code_store_is_keyed_by_lowest_company_id_in_bridge_table(spark, frame):
    accounts_df = select_side_records(
        frame("db_dumps", make_record("account_account", 1, {"code": "40"})), OLD
    )
    bridge_df = spark.createDataFrame(
        [("a", 1, 10), ("a", 1, 9)], ["db_id", "account_id", "company_id"]
    )
    assert (
        upgrade.rekey_json_by_company(accounts_df, bridge_df).first().code_store
        == '{"9":"40"}'
    )


def test_search_matches_literal_terms_and_accepts_custom_predicates(frame):
    markups = ["team_id", "teamXid", "TEAM_ID", None] * 3
    views_df = stored_views(
        frame, *({"arch_prev": m, "name": {"en_US": str(m)}} for m in markups)
    )

    def search_ids(predicate, limit=None):
        return sorted(
            row.id for row in views.record_search(views_df, predicate, limit).collect()
        )

    assert search_ids(views.contains_term("team_id")) == [1, 5, 9]
    assert search_ids(text_field("arch_prev").isin("teamXid", "TEAM_ID"), limit=3) == [
        7,
        10,
        11,
    ]
    english_name = json_text.text(json_text.get_member(field("name"), "en_US"))
    assert search_ids((english_name == "None") & (col("id") > 4)) == [8, 12]


def test_inheritance_cycle_repeats_views_by_depth_but_not_in_transitive_closure(frame):
    views_df = stored_views(
        frame,
        {"arch_db": "gone", "inherit_id": 2},
        {"inherit_id": 1},
        {"inherit_id": 2},
        {},
    )
    by_depth_df = views.find_dependents_by_depth(views_df, ["gone"])
    assert to_multiset(by_depth_df, "depth", "view_id") == to_multiset(
        [(0, 1), (1, 2), (2, 1), (2, 3)]
    )
    closure_df = views.find_transitive_dependents(views_df, ["gone"])
    assert by_key(closure_df, "view_id", "source_view_id", "depth") == {
        1: (1, 0),
        2: (1, 1),
        3: (1, 2),
    }


def test_lookups_match_by_type_and_exact_value(frame):
    values = [
        "2",
        "2.00",
        "20e-1",
        '"2"',
        "2.00000000000000000000001",
        '""',
        "null",
        "true",
    ]
    values += [
        '{"en": "Caf\\u00e9"}',
        '{"in": {"en": "Café"}}',
        '"{\\"en\\": \\"Café\\"}"',
    ]
    rows = [
        make_record("t", record_id, f'{{"c": {value}}}')
        for record_id, value in enumerate(values)
    ]
    records_df = select_side_records(
        frame("db_dumps", *rows, rows[0], make_record("other", 20, {"c": 2})), OLD
    )
    lookups = [
        Lookup("number", "t", "c", [2]),
        Lookup("list", "t", "c", ["2", "", True]),
        Lookup("key", "t", "c", ["Café", ""], key="en"),
        Lookup("id", "t", "id", [0, 10]),
        Lookup("absent", "t", "none", ["", None]),
    ]
    expected_ids = {"number": (0, 1, 2), "list": (3, 5, 7), "key": (8,), "id": (0, 10)}
    expected = (
        (name, record_id, rows[record_id]["definition"])
        for name in expected_ids
        for record_id in expected_ids[name]
    )
    assert to_multiset(
        lookup_records(records_df, lookups), "lookup_name", "id", "definition"
    ) == to_multiset(expected)


def test_upgrade_commits_atomically_and_reports_changes(spark, frame, out):
    account = make_record(
        "account_account", 1, '{"code": "040", "company_id": 6, "limit": 1.50}'
    )
    columns = ("id", "code", "old_erp_id")
    dumps_df = frame(
        "db_dumps",
        *[account] * 2,
        make_record("account_account", 2, {"code_store": {"old_code": None}}),
        make_record("ir_ui_view", 3, {"type": "tree"}),
        make_record("ir_ui_view", 4, {"type": "form", "old_erp_id": None}),
        make_record("ir_ui_view", 5, {"type": "form", "name": "tree"}),
        make_record("res_lang", 6, {"name": "Serbian (Cyrillic) / српски"}),
        make_record("employee_category_rel", 7, {"emp_id": 1}),
        *(
            make_dump_row("column", "account_account", name, "text", "old")
            for name in columns
        ),
        make_dump_row("column", "employee_category_rel", "emp_id", "integer", "old"),
    )
    with stopped_at_commit():
        upgrade_databases(dumps_df, out)
    assert Output(spark, out).latest() is None

    version = upgrade_databases(dumps_df, out)
    assert by_key(version.read("records"), "id", "action", "definition") == {
        1: ("changed", '{"limit":1.50,"code_store":{"6":"040"}}'),
        2: ("unchanged", '{"code_store": {"old_code": null}}'),
        3: ("changed", '{"type":"list"}'),
        4: ("changed", '{"type":"form"}'),
        5: ("unchanged", '{"type": "form", "name": "tree"}'),
        7: ("changed", '{"employee_id":1}'),
    }
    assert version.read("account_companies").collect() == [("a", 1, 6)]
    assert by_key(version.read("columns"), "column_name", "data_type") == {
        "id": "text",
        "code_store": "jsonb",
        "employee_id": "integer",
    }
    report = by_key(version.read("report"), "table_name", "changed", "deleted")
    assert (report["ir_ui_view"], report["res_lang"]) == ((2, 0), (0, 1))
