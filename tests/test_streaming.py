from __future__ import annotations

import json
import os
from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from duebook.streaming import documents, escalation, runner, traffic
from tests.support import (
    build_arrow_table,
    to_multiset,
    by_key,
    stopped_at_commit,
    write_files,
)


@pytest.fixture
def landing(tmp_path) -> Path:
    return Path(write_files(tmp_path / "landing", {}))


def write_landing_file(folder, table_name, *rows, as_of=None):
    arrow_table = build_arrow_table(table_name, rows)
    if as_of:
        arrow_table = arrow_table.append_column("as_of", pa.array([as_of] * len(rows)))
    pq.write_table(arrow_table, folder / f"{len(list(folder.iterdir()))}.parquet")


def run_with_commit_failures(run_stream):
    """Fail a stream just before and just after its output commits, then run it to completion."""
    for after_commit in (False, True):
        with stopped_at_commit(after=after_commit):
            run_stream()
    return run_stream()


def make_participant_page(*abns):
    return json.dumps(
        {"matches": [{"participantID": {"value": f"0151:{abn}"}} for abn in abns]},
        indent=1,
    )


def test_pages_are_appended_exactly_once_across_restarts(spark, landing, out):
    def run_stream():
        return documents.ingest_participants(
            spark, str(landing), out, files_per_batch=2
        )

    # The malformed pages are synthetic.
    write_files(
        landing,
        {"a/1.json": make_participant_page(1, 2), "a/2.json": "<html>", "a/3.json": ""},
    )
    run_stream()
    write_files(
        landing,
        {
            "b/1.json": make_participant_page(1, 2),
            "b/old.json": make_participant_page(3),
            "b/_partial": make_participant_page(4),
        },
    )
    os.utime(landing / "b/old.json", (86400, 86400))
    output = run_with_commit_failures(run_stream)

    participants_df = documents.read_participants(output)
    assert to_multiset(participants_df, "abn", "country") == to_multiset(
        (abn, "") for abn in "12123"
    )
    assert by_key(output.read_appended("pages"), "path", "parsed") == {
        "a/1.json": True,
        "a/2.json": False,
        "a/3.json": False,
        "b/1.json": True,
        "b/old.json": True,
    }


def test_valid_and_invalid_documents_share_one_output(spark, landing, out):
    # The invalid documents are synthetic.
    valid_json = '{"ref": "A",\r\n "line_items": [{"tax_percent": 10}]}'
    write_files(
        landing,
        {
            "good + é.json": valid_json,
            "cut.json": valid_json[:20],
            "empty.json": "",
            "raw": b"\xff",
        },
    )
    output = run_with_commit_failures(
        lambda: documents.enrich_invoices(spark, str(landing), out)
    )

    rows = by_key(output.read_appended("documents"), "path", "status", "json")
    status, text = rows.pop("good + é.json")
    assert (status, json.loads(text)["line_items"][0]["line_tax_code"]) == (
        "ok",
        "AUS_GST_10",
    )
    assert {
        path: (s, json.loads(text)["original_data"]) for path, (s, text) in rows.items()
    } == {
        "cut.json": ("error", valid_json[:20]),
        "empty.json": ("error", ""),
        "raw": ("error", None),
    }


def test_manifest_entries_are_processed_once_without_listing_landing_folder(
    spark, landing, tmp_path, out, monkeypatch
):
    def run_stream():
        return documents.enrich_invoices(
            spark, str(landing), out, manifests=manifest_dir
        )

    monkeypatch.delattr(runner, "list_folder")
    manifest_dir = write_files(tmp_path / "manifests", {})
    assert run_stream().read_appended("documents").collect() == []
    write_files(tmp_path, {"outside.json": "{}"})
    write_files(
        landing,
        {"a/1.json": "{}", "a/2.json": "", "b/3.json": "{}", "silent.json": "{}"},
    )
    write_files(tmp_path / "manifests", {"first": "a/1.json\na/2.json\n\na/1.json"})
    run_stream()
    write_files(
        tmp_path / "manifests", {"second": "a/2.json\nb/3.json\n../outside.json"}
    )
    assert by_key(
        run_with_commit_failures(run_stream).read_appended("documents"),
        "path",
        "status",
    ) == {
        "a/1.json": "ok",
        "a/2.json": "error",
        "b/3.json": "ok",
        "../outside.json": "error",
    }


def test_late_messages_are_counted_once(spark, landing, out):
    def run_stream():
        return traffic.count_messages(spark, str(landing), out)

    def make_message(state, *datetime_parts):
        return {
            "legal_entity_id": 1,
            "message_state": state,
            "offset_date_time": datetime(*datetime_parts),
        }

    write_landing_file(
        landing,
        "messages",
        make_message("ACCEPTED", 2024, 6, 30, 14),
        make_message(None, 2025, 7, 1),
    )
    run_stream()
    write_landing_file(
        landing, "messages", make_message("REJECTED", 2024, 7, 1, 13, 59)
    )
    assert to_multiset(
        run_with_commit_failures(run_stream).read("daily_counts")
    ) == to_multiset([(1, date(2024, 7, 1), 1, 1, 0), (1, date(2025, 7, 1), 0, 0, 1)])


def test_duplicate_and_out_of_order_attempts_do_not_overwrite_latest(
    frame, landing, out
):
    delivered_by_id = {1: False, 2: False, 3: True}
    deliveries_df = frame(
        "deliveries", *({"id": k, "delivered": v} for k, v in delivered_by_id.items())
    )

    def run_stream():
        return traffic.track_delivery_failures(deliveries_df, str(landing), out)

    def write_attempts(*rows):
        columns = ("id", "id_message_del", "response")
        write_landing_file(
            landing, "delivery_attempts", *(dict(zip(columns, row)) for row in rows)
        )

    write_attempts((9, 1, None), (5, 1, "busy"), (6, 2, "down"), (7, 3, "fine"))
    run_stream()
    write_attempts((5, 1, "busy"), (2, 1, "late"))
    assert to_multiset(
        run_with_commit_failures(run_stream).read("failed_deliveries")
    ) == to_multiset([(1, None, 3, 9, None), (2, None, 1, 6, "down")])


def test_each_voucher_is_escalated_in_first_snapshot_where_due(tables, landing, out):
    inputs = tables(
        identities=[
            {"id": 1, "kind": "user", "employee_id": 2},
            {"id": 2, "kind": "employee", "parent_id": 3},
            {"id": 3, "kind": "employee", "work_email": "boss@corp.example"},
        ]
    )
    defaults = {"state": "reviewing", "type_of_match": "contract"}
    vouchers = [
        {
            **defaults,
            "id": voucher_id,
            "invoice_owner": owner_id,
            "next_approver_assigned_date": assigned_at,
        }
        for voucher_id, owner_id, assigned_at in [
            (1, 1, datetime(2025, 7, 1)),
            (2, 404, datetime(2025, 7, 1)),
            (3, 1, datetime(2025, 7, 5)),
            (4, 1, datetime(2025, 7, 9)),
        ]
    ]

    def run_stream():
        return escalation.escalate_once(inputs, str(landing), out)

    write_landing_file(landing, "vouchers", *vouchers, as_of=datetime(2025, 7, 4))
    run_stream()
    for day in (7, 10):
        write_landing_file(landing, "vouchers", *vouchers, as_of=datetime(2025, 7, day))
    output = run_with_commit_failures(run_stream)

    handled_at_by_id = by_key(
        output.read_appended("ledger"), "voucher_id", "handled_at"
    )
    assert {voucher_id: ts.day for voucher_id, ts in handled_at_by_id.items()} == {
        1: 4,
        2: 4,
        3: 7,
    }
    assert to_multiset(output.read_appended("outbox"), "voucher_id") == to_multiset(
        [(1,), (3,)]
    )
