from __future__ import annotations

import html
from datetime import date, datetime
from decimal import Decimal

import pytest

from duebook.jobs import workflow
from duebook.operators import recipients, rules
from duebook.operators.escalation import NOTE_NO_ADDRESS, NOTE_NO_MANAGER, NOTE_SENT
from duebook.operators.notices import NoticeTemplate
from duebook.queries import load_sql_statement
from duebook.queries.workflow import (
    manager_notice_outbox,
    notice_outbox,
    owner_notice_outbox,
)
from duebook.sources.tables import Tables
from tests.support import to_multiset, by_key, run_sql, read_stored_rows

AS_OF = date(2025, 7, 10)


def make_user(key, **fields):
    return {"id": key, "kind": "user", **fields}


def make_employee(key, parent=None, **fields):
    return {"id": key, "kind": "employee", "parent_id": parent, **fields}


def make_stalled_record(key, owner=1, **fields):
    defaults = {"state": "reviewing", "type_of_match": "contract", "company_id": 1}
    assignment = {
        "invoice_owner": owner,
        "next_approver_assigned_date": datetime(2025, 7, 8),
    }
    return {"id": key, **defaults, **assignment, **fields}


def test_employee_with_user_never_falls_back_to_own_partner_email(tables):
    inputs = tables(
        identities=[
            make_user(1, partner_id=91),
            make_user(2, partner_id=92),
            make_employee(11, work_email="\t work@corp.example\n", user_id=1),
            make_employee(12, work_email=" ", user_id=1, partner_id=93),
            make_employee(13, user_id=2, partner_id=93),
            make_employee(14, user_id=404, partner_id=93),
            make_employee(15, partner_id=93),
        ],
        partners=[
            {"id": 91, "email": "user@corp.example "},
            {"id": 92, "email": "\N{NO-BREAK SPACE}"},
            {"id": 93, "email": "own@corp.example"},
        ],
    )
    assert by_key(
        recipients.resolve_employee_addresses(workflow.get_people(inputs)),
        "id",
        "email_to",
    ) == {
        11: "work@corp.example",
        12: "user@corp.example",
        13: None,
        14: None,
        15: "own@corp.example",
    }


def test_cyclic_manager_chain_never_resolves_employee_as_own_recipient(tables):
    address = {"work_email": "boss@corp.example"}
    employees = [
        make_employee(1, 2, **address),
        make_employee(2, 3),
        make_employee(3, 1),
        make_employee(4, 4, **address),
    ]
    employees += [make_employee(5, 6), make_employee(6, 5), make_employee(7, 404)]
    recipients_df = recipients.resolve_manager_chain_recipients(
        workflow.get_people(tables(identities=employees))
    )
    unresolved = dict.fromkeys([1, 4, 5, 6, 7], (None, None))
    assert by_key(recipients_df, "employee_id", "manager_id", "hops") == {
        2: (1, 2),
        3: (1, 1),
        **unresolved,
    }


def test_escalation_marks_sent_and_skipped_vouchers_and_is_idempotent(tables, out):
    inputs = tables(
        identities=[
            *(make_user(key, employee_id=key + 10) for key in (1, 2)),
            make_employee(11, 21),
            make_employee(12, 22),
            make_employee(21, work_email="boss@corp.example"),
            make_employee(22),
        ],
        lookups=[
            {"id": 5, "kind": "contract", "name": "Cleaning", "external_ref": "EXT-5"}
        ],
        vouchers=[
            make_stalled_record(
                1,
                contract_id=5,
                display_name="INV/1",
                total_amount_incl_vat=Decimal(1200),
            ),
            make_stalled_record(2, owner=2),
            make_stalled_record(3, owner=404),
            make_stalled_record(
                4, next_approver_assigned_date=datetime(2025, 7, 8, 0, 0, 1)
            ),
            make_stalled_record(5, custom_10=""),
            make_stalled_record(6, contract_claim_matched=True),
            make_stalled_record(7, company_id=2),
            make_stalled_record(8, state=None),
            make_stalled_record(9, state="approved", custom_10="earlier"),
        ],
    )
    first_run = workflow.escalate_stalled_vouchers(inputs, out, AS_OF, companies=[1])
    updated_df = first_run.read("vouchers")
    expected_notes = [
        NOTE_SENT,
        NOTE_NO_ADDRESS,
        NOTE_NO_MANAGER,
        None,
        "",
        None,
        None,
        None,
        "earlier",
    ]
    assert by_key(updated_df, "id", "custom_10") == dict(enumerate(expected_notes, 1))
    assert to_multiset(updated_df.drop("custom_10")) == to_multiset(
        inputs.vouchers.drop("custom_10")
    )
    (notice,) = first_run.read("outbox").collect()
    assert notice.email_to == "boss@corp.example"
    assert all(text in notice.body_html for text in ("INV/1", "1,200.00", "EXT-5"))

    second_run = workflow.escalate_stalled_vouchers(
        inputs, out, AS_OF, companies=[1], vouchers=updated_df
    )
    assert second_run.read("outcomes").isEmpty() and second_run.read("outbox").isEmpty()


@pytest.mark.parametrize(
    ("report", "addressees", "label"),
    [
        (manager_notice_outbox, "manager_recipients", "name"),
        (owner_notice_outbox, "owner_recipients", "external_ref"),
    ],
)
def test_notices_include_html_escaped_voucher_fields(
    spark, rough_dir, report, addressees, label
):
    vouchers = {row["id"]: row for row in read_stored_rows(rough_dir, "vouchers")}
    contracts = {
        r["id"]: r[label]
        for r in read_stored_rows(rough_dir, "lookups")
        if r["kind"] == "contract"
    }
    expected = {
        r["voucher_id"]: r
        for r in run_sql(rough_dir, load_sql_statement(addressees)).to_pylist()
    }
    notices_df = report(spark, rough_dir)
    assert by_key(notices_df, "voucher_id", "status") == {
        k: r["status"] for k, r in expected.items()
    }
    for voucher_id, status, *values, subject, body in notices_df.collect():
        if status != "queued":
            assert {*values, subject, body} == {None}
            continue
        voucher = vouchers[voucher_id]
        assert values == [
            expected[voucher_id]["email_to"],
            expected[voucher_id]["recipient_name"],
            f"{voucher['total_amount_incl_vat'] or 0:,.2f}",
            contracts.get(voucher["contract_id"]) or "N/A",
            voucher["document_id"] or "N/A",
        ]
        assert (voucher["display_name"] or "") in subject and f'/{voucher_id}"' in body
        assert all(
            html.escape(text or "") in body
            for text in (voucher["display_name"], *values[1:])
        )


def test_outbox_preview_has_notice_for_each_stalled_voucher_with_email(
    spark, sample_dir
):
    outcomes = run_sql(
        sample_dir, load_sql_statement("escalate_stalled_vouchers")
    ).to_pylist()
    expected = {
        row["voucher_id"]: row["email_to"] for row in outcomes if row["email_to"]
    }
    assert (
        by_key(notice_outbox(spark, sample_dir), "voucher_id", "email_to") == expected
    )


def test_owner_notices_support_custom_template(tables, out):
    inputs = tables(
        identities=[make_user(1, partner_id=1, name="A <b>")],
        partners=[{"id": 1, "email": "a@corp.example"}],
        vouchers=[
            make_stalled_record(7, total_amount_incl_vat=Decimal(-7)),
            make_stalled_record(8, owner=None),
        ],
    )
    template = NoticeTemplate(
        "/v?a&id=", "{recipient}: {invoice}", "{recipient} {amount} {link}"
    )
    outbox_df = workflow.queue_owner_notices(inputs, out, template).read("outbox")
    assert to_multiset(outbox_df, "subject", "body_html") == to_multiset(
        [("A <b>: ", "A &lt;b&gt; -7.00 /v?a&amp;id=7")]
    )


def test_backfill_treats_whitespace_as_non_empty_and_is_idempotent(frame):
    pairs = [(None, " R "), ("", "R"), (" ", "R"), (None, ""), ("PO", "R")]
    vouchers = (
        {"id": i, "order_number": number, "reference": ref}
        for i, (number, ref) in enumerate(pairs)
    )
    backfilled_df = rules.backfill_order_number(frame("vouchers", *vouchers))
    assert by_key(backfilled_df, "id", "order_number", "type_of_match") == dict(
        enumerate(
            [
                (" R ", "contract"),
                ("R", "contract"),
                (" ", None),
                (None, None),
                ("PO", None),
            ]
        )
    )
    assert rules.backfill_order_number(backfilled_df).filter("changed").isEmpty()


@pytest.mark.parametrize(
    ("job", "table", "updated"),
    [
        (
            workflow.backfill_order_numbers,
            "vouchers",
            ["order_number", "type_of_match"],
        ),
        (workflow.propagate_vendor_field, "purchase_orders", ["custom_1"]),
    ],
)
def test_update_jobs_publish_full_table(spark, sample_dir, out, job, table, updated):
    inputs = Tables(spark, sample_dir)
    version = job(inputs, out)
    assert to_multiset(version.read(table).drop(*updated)) == to_multiset(
        inputs.read(table).drop(*updated)
    )
    assert to_multiset(version.read(table), "id", *updated) == to_multiset(
        version.read("changes"), "id", *updated
    )


def test_component_mismatch_count_uses_null_safe_equality(frame):
    pairs = [
        ("top", "sub"),
        (None, None),
        (None, "nowhere"),
        (None, "sub"),
        ("top", None),
    ]
    lines = [{"component_1": first, "component_2": second} for first, second in pairs]
    orders_df = frame(
        "purchase_orders",
        {"id": 1, "order_lines": [*lines, lines[-1], None]},
        {"id": 2},
    )
    mismatch_counts_df = rules.count_component_mismatches(
        orders_df, frame("lookups", {"code": "sub", "parent_code": "top"})
    )
    assert to_multiset(mismatch_counts_df) == to_multiset([(1, True, 3), (2, False, 0)])
