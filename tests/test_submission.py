"""Tests for exactly-once queueing of invoice requests and resolution of update targets."""

from __future__ import annotations

import json
from datetime import datetime

from duebook.jobs.invoices import queue_invoice_requests
from duebook.queries.invoices import invoice_submit_once
from duebook.sources.outputs import Output
from tests.support import to_multiset, by_key, stopped_at_commit
from tests.test_supplier_invoice import NAMESPACE_PREFIX, parse_request

INVOICE = "Supplier_Invoice_Reference"
ADJUSTMENT = "Supplier_Invoice_Adjustment_Reference"
UPDATE_PAYLOAD = {"addOnly": False, "ref": "R", "supplierInvoiceReference": " I&1 "}

# Documents in arrival order, each with its expected action, reference name and target ID.
CASES = [
    ({"ref": "A"}, "add", None, None),
    ({**UPDATE_PAYLOAD, "addOnly": "false"}, "add", None, None),
    (UPDATE_PAYLOAD, "update", INVOICE, " I&1 "),
    ({"addOnly": False, "ref": 7}, "no_target", None, None),
    ([], "quarantined", None, None),
    ({**UPDATE_PAYLOAD, "supplierInvoiceReference": ""}, "update", INVOICE, "R"),
    ({**UPDATE_PAYLOAD, "move_type": "in_refund"}, "update", ADJUSTMENT, "R"),
    (
        {
            **UPDATE_PAYLOAD,
            "move_type": "in_refund",
            "supplierInvoiceAdjustmentReference": "J",
        },
        *("update", ADJUSTMENT, "J"),
    ),
    (UPDATE_PAYLOAD, "repeat", None, None),
    ({"addOnly": False, "ref": 7}, "repeat", None, None),
    ([], "quarantined", None, None),
]
FILES = [
    {
        "file_id": -n,
        "feed": "invoice",
        "is_dir": False,
        "landed_at": datetime(2025, 1, n + 1),
        "body": json.dumps(document),
    }
    for n, (document, *_) in enumerate(CASES)
]
EXPECTED = {-n: case[1:] for n, case in enumerate(CASES)}


def expected_file_ids(*actions: str) -> list[tuple[int]]:
    return [
        (file_id,) for file_id, (action, *_) in EXPECTED.items() if action in actions
    ]


def test_only_update_requests_start_with_reference_element(spark, tables):
    rows = invoice_submit_once(spark, tables(landed_files=FILES).folder).collect()
    valid_cases = {
        file_id: case for file_id, case in EXPECTED.items() if case[0] != "quarantined"
    }
    assert {row.file_id: row[1:4] for row in rows} == valid_cases
    for row in rows:
        assert (row.request_xml is not None) == (row.action in ("add", "update"))
        if row.request_xml:
            first_child = parse_request(row.request_xml)[0]
            assert first_child.tag == NAMESPACE_PREFIX + (
                row.reference_name or "Business_Process_Parameters"
            )
            assert first_child.findtext(f"{NAMESPACE_PREFIX}ID") == row.target_id


def test_requests_are_queued_exactly_once_across_restarts(spark, frame, out):
    queue_invoice_requests(frame("landed_files", *FILES[:5]), out)
    for after_commit in (False, True):
        with stopped_at_commit(after=after_commit):
            queue_invoice_requests(frame("landed_files", *FILES[3:]), out)
    queue_invoice_requests(frame("landed_files", *FILES), out)

    read_table = Output(spark, out).read_appended
    assert (
        by_key(read_table("ledger"), "file_id", "action", "reference_name", "target_id")
        == EXPECTED
    )
    assert to_multiset(read_table("outbox"), "file_id") == to_multiset(
        expected_file_ids("add", "update")
    )
    assert to_multiset(read_table("quarantine"), "file_id") == to_multiset(
        expected_file_ids("quarantined")
    )
    assert to_multiset(read_table("no_target"), "file_id") == to_multiset(
        expected_file_ids("no_target")
    )


def test_incremental_run_detects_processed_files_and_duplicates_without_ledger_scan(
    frame, out, monkeypatch
):
    queue_invoice_requests(frame("landed_files", *FILES[:5]), out)
    monkeypatch.delattr(Output, "_published")
    ledger_df = queue_invoice_requests(frame("landed_files", *FILES), out).read(
        "ledger"
    )
    assert by_key(ledger_df, "file_id", "action") == {
        file_id: action for file_id, (action, *_) in EXPECTED.items() if file_id <= -5
    }


def test_deduplicates_against_ledger_written_without_indexes(
    spark, frame, tmp_path, out
):
    first_run = queue_invoice_requests(
        frame("landed_files", *FILES[:5]), str(tmp_path / "first")
    )
    Output(spark, out).publish(ledger=first_run.read("ledger"))
    queue_invoice_requests(frame("landed_files", *FILES), out)
    ledger_df = Output(spark, out).read_appended("ledger")
    assert to_multiset(ledger_df, "file_id", "action") == to_multiset(
        (n, case[0]) for n, case in EXPECTED.items()
    )
