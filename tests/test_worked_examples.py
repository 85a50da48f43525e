"""Test the standard reports against small inputs with manually calculated results."""

from __future__ import annotations

import json
from datetime import date, datetime
from decimal import Decimal

import pytest

from duebook.queries import get_standard_queries
from tests.support import to_multiset, by_key, make_record

JULY = datetime(2024, 7, 1)
AUGUST = datetime(2024, 8, 1)
NEXT_JULY = datetime(2025, 7, 1)
DEFAULT_BILL = {
    "company_id": 1,
    "partner_id": 1,
    "invoice_date": date(2024, 7, 1),
    "invoice_type_e_invoice": "e-invoice",
    "move_type": "in_invoice",
}


@pytest.fixture
def report(spark, tables):
    return lambda name, **inputs: get_standard_queries()[name](
        spark, tables(**inputs).folder
    )


def rows(names: str, *values: tuple, **shared: object) -> list[dict]:
    return [{**shared, **dict(zip(names.split(), row))} for row in values]


def make_receipts(*names: str) -> list[dict]:
    return [{"sender_party_name": name} for name in names]


MESSAGE_TABLES = {
    "messages": rows(
        "id legal_entity_id offset_date_time created_date_time attached_invoice_id receipts",
        (1, 1, JULY, NEXT_JULY, 10, make_receipts("a", "a")),
        (2, 1, None, AUGUST, 404, []),
        (3, 2, AUGUST, None, 11, None),
        (4, 3, NEXT_JULY, AUGUST, 10, None),
        (5, 3, AUGUST, AUGUST, 12, None),
        (6, None, AUGUST, AUGUST, 10, None),
        (7, 3, None, None, 10, None),
    ),
    "invoices": rows(
        "id document_type", (10, "CreditNote"), (11, None), (12, "invoice")
    ),
    "deliveries": rows(
        "id document_id delivered",
        *((key, key, False) for key in (1, 3, 4, 5, 6, 7)),
        (8, 1, True),
        (9, 3, None),
    ),
}


def test_message_log_joins_receipts_and_deliveries_within_date_range(report):
    columns = ("message_id", "sender_party_name", "document_type", "delivered")
    log_rows = report("message_log", **MESSAGE_TABLES).select(*columns).collect()
    assert [row.message_id for row in log_rows] == [3, 3, 1, 1, 1, 1, 2]
    duplicate_rows = [(1, "a", "CreditNote", False), (1, "a", "CreditNote", True)] * 2
    unique_rows = [(2, None, None, None), (3, None, None, False), (3, None, None, None)]
    assert to_multiset(log_rows) == to_multiset(duplicate_rows + unique_rows)


def test_failed_delivery_counts_once_per_receipt_despite_successful_delivery(report):
    assert to_multiset(
        report("delivery_failed_count", **MESSAGE_TABLES)
    ) == to_multiset([(1, 2), (2, 1)])


def test_ledger_invoice_log_keeps_moves_with_unmatched_references(report):
    overrides = [
        {"voucher_id": 1, "currency_id": 1, "invoice_owner": 1, "state": "cancel"},
        {
            "voucher_id": 404,
            "currency_id": 2,
            "invoice_owner": 2,
            "move_type": "out_refund",
        },
        {"move_type": "entry"},
        {"partner_id": 2},
        {"company_id": None},
        {"invoice_date": date(2025, 7, 1)},
        {"invoice_type_e_invoice": "OCR"},
    ]
    log_df = report(
        "ledger_invoice_log",
        ledger_moves=[
            {**DEFAULT_BILL, "id": key, **fields}
            for key, fields in enumerate(overrides, 1)
        ],
        partners=rows("id name", (1, "Vendor"), (2, None)),
        vouchers=rows("id order_number_id create_date", (1, 1, JULY)),
        purchase_orders=rows("id name", (1, "PO1")),
        lookups=rows(
            "id kind name", (1, "currency", "AUD"), (2, "country", "Australia")
        ),
        identities=rows("id kind name", (1, "user", "Owner"), (2, "employee", "Staff")),
    )
    columns = ("document_class", "po_number", "currency", "owner_name", "received_at")
    assert by_key(log_df, "move_id", *columns) == {
        1: ("Invoice", "PO1", "AUD", "Owner", JULY),
        2: ("CreditNote", None, None, None, None),
    }


def test_propagate_vendor_field_distinguishes_null_from_empty_string(report):
    orders = [
        (1, 1, "A"),
        (2, 1, None),
        (3, 2, ""),
        (4, 2, None),
        (5, 404, None),
        (6, None, ""),
    ]
    updated_df = report(
        "propagate_vendor_field",
        partners=rows("id custom_1 active", (1, "A", False), (2, None, True)),
        purchase_orders=rows("id partner_id custom_1", *orders),
    )
    assert by_key(updated_df, "order_id", "partner_id", "custom_1", "changed") == {
        1: (1, "A", False),
        2: (1, "A", True),
        3: (2, None, True),
        4: (2, None, False),
        5: (404, "", True),
        6: (None, "", False),
    }


def test_missing_modules_lists_modules_in_use_only_in_old_database(report):
    modules = [
        ("a", "old", "sale", "installed"),
        ("a", "old", "sale", "to upgrade"),
        ("a", "new", "sale", "uninstalled"),
        ("a", "old", "crm", "to install"),
        ("a", "new", "CRM", "installed"),
        ("b", "new", "crm", "installed"),
        ("a", "old", "base", "installed"),
        ("a", "new", "base", "to upgrade"),
        ("a", "old", "web", "Installed"),
        ("a", "old", None, "installed"),
    ]
    dumps = [
        make_record("ir_module_module", key, {"name": name, "state": state}, side, db)
        for key, (db, side, name, state) in enumerate(modules)
    ]
    assert report("missing_modules", db_dumps=dumps).collect() == [
        ("a", "crm"),
        ("a", "sale"),
    ]


def test_custom_modules_lists_direct_subdirectories_missing_from_new_tree(report):
    old_paths = "addons/sale addons/Web addons/base addons/x addons/base/deep lib/addons/y addons/"
    entries = [
        *(("tree_old", path, True) for path in old_paths.split()),
        ("tree_old", "addons/file", False),
        *(
            ("tree_new", path, True)
            for path in ("addons/sale_stock", "addons/web", "addons/base")
        ),
        ("tree_new", "addons/x", False),
    ]
    modules_df = report(
        "custom_modules", landed_files=rows("feed path is_dir", *entries)
    )
    assert modules_df.collect() == [("Web",), ("sale",), ("x",)]


def test_reconciliation_assigns_first_matching_status(report):
    document_ids = "ok ok lost twice unknown differs unpushed".split()
    moves = [
        *[
            ("ok", 5, None),
            ("lost", 5, "cancel"),
            ("twice", 5, "posted"),
            ("twice", None, "draft"),
        ],
        *[
            ("unknown", None, "posted"),
            ("differs", 6, "posted"),
            ("unpushed", 5, "posted"),
        ],
    ]
    result_df = report(
        "message_ledger_reconcile",
        messages=rows(
            "id document_id attached_invoice_id",
            *(
                (key, doc_id, 2 if key == 1 else 1)
                for key, doc_id in enumerate(document_ids)
            ),
            message_state="ACCEPTED",
        ),
        deliveries=rows(
            "id document_id pushed_to_erp", *((n, n % 7, n != 6) for n in range(8))
        ),
        invoices=rows("id total_invoice_amount", (1, Decimal(-5)), (2, Decimal(9))),
        ledger_moves=rows(
            "id voucher_document_id amount_total state",
            *((key, *move) for key, move in enumerate(moves)),
            **DEFAULT_BILL,
        ),
    )
    assert by_key(result_df, *result_df.columns) == {
        "ok": (2, 1, 5, 5, "matched"),
        "lost": (1, 0, 5, None, "not_in_ledger"),
        "twice": (1, 2, 5, 5, "posted_repeatedly"),
        "unknown": (1, 1, 5, None, "amount_unknown"),
        "differs": (1, 1, 5, 6, "amount_differs"),
        "unpushed": (0, 1, None, 5, "no_message"),
    }


def test_sender_scorecard_counts_each_message_and_attempt_once(report):
    scorecard_df = report(
        "sender_scorecard",
        messages=rows(
            "id sender_value document_id message_state offset_date_time created_date_time receipts",
            (1, "0151:7", "d", "ACCEPTED", AUGUST, NEXT_JULY, make_receipts("a", "b")),
            (2, "7", "d", "REJECTED", None, JULY),
            (3, "0151:7:x", None, "accepted"),
            (4, " 7"),
            (5, "0151:"),
            (6, None),
        ),
        deliveries=rows(
            "id document_id delivered", (1, 1, False), (2, 1, False), (3, 2, None)
        ),
        delivery_attempts=rows(
            "id id_message_del", (1, 1), (1, 1), (2, 2), (3, 3), (4, 404)
        ),
    )
    assert by_key(scorecard_df, *scorecard_df.columns) == {
        "7": (3, 1, 1, 1, 1, 3, JULY, AUGUST),
        " 7": (1, 0, 0, 0, 0, 0, None, None),
    }


def test_vendor_ranking_uses_rounded_interest_and_breaks_ties_by_lowest_id(report):
    # Due on 8 July, so two days late at 0.1% a day: 502.50 accrues 1.005, which rounds to 1.01.
    bills = [
        (12, "502.50"),
        (12, "502.50"),
        *((vendor, "1005") for vendor in range(1, 12)),
    ]
    moves = [
        (key, vendor, Decimal(amount)) for key, (vendor, amount) in enumerate(bills)
    ]
    ranking_df = report(
        "vendor_interest_ranking",
        ledger_moves=rows(
            "id partner_id amount_total currency_id",
            *moves,
            (20, 1, Decimal(50), 2),
            (21, 2, None, 2),
            **DEFAULT_BILL
            | {"voucher_id": 1, "state": "posted", "payment_state": "not_paid"},
        ),
        vouchers=rows("id create_date", (1, datetime(2025, 7, 3))),
        partners=rows("id", *((vendor,) for vendor in range(1, 13)), name="V"),
        lookups=rows(
            "id kind name start_date end_date daily_rate",
            (1, "rate", None, date(2025, 1, 1), date(2025, 12, 31), Decimal("0.001")),
            (2, "currency", "AUD"),
        ),
    )
    tied_rows = [
        (1, "unknown", n + 1, n, "V", 1, Decimal("2.01"), 2) for n in range(1, 10)
    ]
    top_row = (1, "unknown", 1, 12, "V", 2, Decimal("2.02"), 2)
    assert to_multiset(ranking_df) == to_multiset(
        [top_row, *tied_rows, (1, "AUD", 1, 1, "V", 1, Decimal("0.10"), 2)]
    )


def test_orphan_owner_vouchers_are_reassigned_only_to_active_non_orphan_managers(
    report,
):
    users = rows(
        "id ldap_config_id ldap_dn employee_id active",
        *((key, 1, f"cn={key}", 10 + key, True) for key in (1, 2, 3, 4)),
        (5, 1, "CN=É", None, True),
        (6, 2, "cn=6", None, None),
        (7, 1, "", None, True),
        kind="user",
    )
    employees = [
        (11, 21, None),
        (12, 22, None),
        (13, 23, None),
        (21, None, 5),
        (22, None, 1),
        (23, None, 6),
    ]
    result_df = report(
        "orphan_owner_vouchers",
        identities=[
            *users,
            *rows("id parent_id user_id", *employees, kind="employee"),
            *rows(
                "id ldap_config_id ldap_dn",
                (31, 1, "cn=é"),
                (32, 2, "cn=1"),
                kind="entry",
            ),
        ],
        lookups=rows("id snapshot_complete", (1, True), (2, False), kind="ldap_config"),
        vouchers=rows(
            "id invoice_owner state",
            *((n, n, "reviewing") for n in range(1, 8)),
            (8, 1, "done"),
        ),
    )
    assert by_key(result_df, "voucher_id", "new_owner_id") == {
        1: 5,
        2: None,
        3: None,
        4: None,
    }


def test_orphan_check_flags_whether_referenced_row_was_excluded_from_migration(report):
    spec = {
        "filter_by_company": True,
        "many2one_mapping": {"boss": {"referenced_table": "person"}},
    }
    boss_ids = {1: 2, 2: 8, 3: 9, 4: 404, 5: "404", 6: None}
    orphans_df = report(
        "migration_orphan_check",
        db_dumps=[
            *(
                make_record("person", n, {"company_id": 6, "boss": boss_id})
                for n, boss_id in boss_ids.items()
            ),
            make_record("person", 9, {"company_id": 7, "boss": 404}),
            make_record("person", 8, {"boss": 50}, "new"),
            make_record("person", 50, {}, "new", db="b"),
        ],
        lookups=rows("id kind code spec", (1, "mapping", "person", json.dumps(spec))),
    )
    expected = {3: (9, True), 4: (404, False), 8: (50, False)}
    assert by_key(orphans_df, "id", "missing_id", "left_behind") == expected


def test_constraint_check_reports_each_value_violating_target_schema(report):
    columns = rows(
        "name definition is_nullable column_default",
        ("id", "smallint", "NO", None),
        *[("size", "integer", "NO", "0")] * 2,
        ("flag", "boolean", "YES", None),
        ("filled", "text", "NO", "''"),
        db_id="a",
        side="new",
        kind="column",
        table_name="item",
    )
    spec = json.dumps({"normal_mapping": {"size": "size", "flag": "flag"}})
    violations_df = report(
        "migration_constraint_check",
        db_dumps=[
            *columns,
            {**columns[0], "db_id": "b", "name": "needed", "definition": None},
            make_record("item", 1, {"size": -(2**31), "flag": True}),
            make_record("item", 2, {"size": 2**31, "flag": "True"}),
            make_record("item", 3, {"size": " 5"}),
            make_record("item", 32768, {}),
            make_record("item", 9, {"size": 1}, db="b"),
        ],
        lookups=rows("id kind code spec", (1, "mapping", "item", spec)),
    )
    assert to_multiset(violations_df.drop("db_id", "table_name")) == to_multiset(
        [
            (2, "size", "bad_value", "integer", "2147483648"),
            (2, "flag", "bad_value", "boolean", "True"),
            (3, "size", "bad_value", "integer", " 5"),
            (32768, "id", "bad_value", "smallint", "32768"),
            (32768, "size", "null_not_allowed", "integer", None),
            (9, "id", "unknown_column", None, "9"),
            (9, "size", "unknown_column", None, "1"),
            (9, "flag", "unknown_column", None, None),
            (9, "needed", "null_not_allowed", None, None),
        ]
    )
