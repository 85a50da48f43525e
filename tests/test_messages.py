from __future__ import annotations

from datetime import date, datetime

import pytest
from pyspark.sql.functions import explode, lit, sequence

from duebook.operators import messages, traffic
from duebook.operators.selection import Selection, filter_ledger, filter_messages
from duebook.queries.dashboard import delivery_failed_detail, rejected_detail
from duebook.queries.traffic import distinct_senders_approx
from tests.support import to_multiset, by_key, run_sql, read_stored_rows

JULY_SELECTION = Selection(date(2024, 7, 1), date(2024, 8, 1))
RECEIPT = {"sender_party_name": "Example Pty Ltd"}


def make_message(message_id, **overrides):
    defaults = {"legal_entity_id": 1, "message_state": "ACCEPTED"}
    return {
        "id": message_id,
        "offset_date_time": datetime(2024, 7, 15),
        **defaults,
        **overrides,
    }


def ids(df, column="id"):
    return sorted(row[column] for row in df.collect())


def test_sender_abn_is_the_second_field_or_the_whole_value(frame):
    senders = {1: "0151:7", 2: "7", 3: "0151:7:x", 4: "0151: 7", 5: "0151:", 6: None}
    messages_df = frame(
        "messages",
        *(make_message(key, sender_value=value) for key, value in senders.items()),
    )
    actual = by_key(filter_messages(messages_df, JULY_SELECTION), "id", "sender_abn")
    assert actual == {1: "7", 2: "7", 3: "7", 4: " 7", 5: "", 6: None}


def test_window_is_half_open_and_falls_back_to_created_time(frame):
    messages_df = frame(
        "messages",
        make_message(1, offset_date_time=datetime(2024, 7, 1)),
        make_message(
            2,
            offset_date_time=datetime(2024, 8, 1),
            created_date_time=datetime(2024, 7, 9),
        ),
        make_message(
            3, offset_date_time=None, created_date_time=datetime(2024, 7, 31, 23, 59)
        ),
        make_message(4, offset_date_time=None),
        make_message(5, legal_entity_id=None),
    )
    assert ids(filter_messages(messages_df, JULY_SELECTION)) == [1, 3]
    assert ids(filter_messages(messages_df, Selection())) == [1, 2, 3, 4]


def test_local_window_follows_daylight_saving(frame):
    times = [(6, 30, 13, 59), (6, 30, 14, 0), (12, 31, 12, 59), (12, 31, 13, 0)]
    rows = [
        make_message(i, offset_date_time=datetime(2024, *time))
        for i, time in enumerate(times)
    ]
    half_year = Selection(date(2024, 7, 1), date(2025, 1, 1))
    assert ids(
        filter_messages(frame("messages", *rows), half_year, local_window=True)
    ) == [1, 2]


def test_filters_accept_lists_or_dataframes_and_empty_list_matches_nothing(
    spark, frame
):
    messages_df = frame(
        "messages",
        make_message(1, sender_value="0151:7"),
        make_message(2, sender_value="8", legal_entity_id=2),
    )
    duplicate_abns_df = spark.createDataFrame([("7",), ("7",), (None,)], "abn string")
    assert ids(
        filter_messages(messages_df, Selection(vendor_abns=duplicate_abns_df))
    ) == [1]
    assert ids(filter_messages(messages_df, Selection(vendor_abns=["8"]))) == [2]
    assert ids(filter_messages(messages_df, Selection(companies=[2]))) == [2]
    assert ids(filter_messages(messages_df, Selection(vendor_abns=[]))) == []
    with pytest.raises(TypeError, match="must be a list"):
        filter_messages(messages_df, Selection(vendor_abns="78"))


def test_filters_ledger_by_document_type_source_and_vendor_name(frame):
    defaults = {"company_id": 1, "partner_id": 1, "invoice_type_e_invoice": "ocr"}
    moves_df = frame(
        "ledger_moves",
        {**defaults, "id": 1, "move_type": "out_invoice"},
        {
            **defaults,
            "id": 2,
            "move_type": "in_refund",
            "invoice_type_e_invoice": "e-invoice",
        },
        {**defaults, "id": 3, "move_type": "entry"},
        {**defaults, "id": 4, "move_type": "in_invoice", "partner_id": None},
    )
    partners_df = frame("partners", {"id": 1, "name": "Example"})

    def get_matching_ids(**filters):
        return ids(
            filter_ledger(moves_df, partners_df, Selection(**filters)), "move_id"
        )

    assert get_matching_ids() == [1, 2]
    assert get_matching_ids(document_types=["CreditNote"]) == [2]
    assert get_matching_ids(sources=["ocr"]) == [1]
    assert get_matching_ids(vendor_names=["example"]) == []


def test_accepted_count_counts_receipts_and_detail_also_fans_out_by_delivery(frame):
    messages_df = frame("messages", make_message(1, receipts=[RECEIPT, RECEIPT]))
    deliveries_df = frame(
        "deliveries", {"id": 1, "document_id": 1}, {"id": 2, "document_id": 1}
    )
    invoices_df = frame("invoices")
    assert to_multiset(
        messages.accepted_count(messages_df, invoices_df, JULY_SELECTION)
    ) == to_multiset([(1, 2)])
    assert (
        messages.accepted_detail(
            messages_df, deliveries_df, invoices_df, JULY_SELECTION
        ).count()
        == 4
    )


def test_accepted_detail_excludes_other_states_and_keeps_duplicate_and_unmatched_messages(
    frame,
):
    states = {2: None, 3: "accepted", 4: "ACCEPTED ", 5: "REJECTED"}
    excluded_rows = [
        make_message(key, message_state=state) for key, state in states.items()
    ]
    messages_df = frame(
        "messages", make_message(1), make_message(1), make_message(6), *excluded_rows
    )
    deliveries_df = frame(
        "deliveries", {"id": 1, "document_id": 1}, {"id": 2, "document_id": None}
    )
    invoices_df = frame("invoices")
    detail_df = messages.accepted_detail(
        messages_df, deliveries_df, invoices_df, JULY_SELECTION
    )
    assert to_multiset(
        detail_df.select("message_id", "message_state", "delivery_id")
    ) == to_multiset([(1, "ACCEPTED", 1), (1, "ACCEPTED", 1), (6, "ACCEPTED", None)])
    assert messages.accepted_detail(
        frame("messages"), deliveries_df, invoices_df, JULY_SELECTION
    ).isEmpty()


def test_rejected_count_filters_on_invoice_type_and_detail_on_envelope_type(frame):
    rejected_df = frame(
        "messages",
        make_message(
            1, message_state="REJECTED", type_="Order", receipts=[RECEIPT] * 3
        ),
        make_message(
            2, message_state="REJECTED", type_="Invoice", attached_invoice_id=9
        ),
    )
    invoices_df = frame("invoices", {"id": 9, "document_type": "Other"})
    deliveries_df = frame("deliveries")
    assert to_multiset(
        messages.rejected_count(rejected_df, deliveries_df, invoices_df, JULY_SELECTION)
    ) == to_multiset([(1, 3)])
    assert ids(
        messages.rejected_detail(rejected_df, deliveries_df, JULY_SELECTION),
        "message_id",
    ) == [2]


def test_failed_delivery_requires_explicit_false_and_uses_latest_response_even_if_null(
    frame,
):
    deliveries_df = frame(
        "deliveries",
        {"id": 10, "document_id": 1, "delivered": False},
        {"id": 11, "document_id": 1, "delivered": True},
        {"id": 12, "document_id": 2, "delivered": None},
        {"id": 13, "document_id": 2, "delivered": False},
    )
    attempts = [
        (2, 10, None),
        (1, 10, "timeout"),
        (2, 10, None),
        (9, 13, "old"),
        (10, 13, "new"),
    ]
    attempts_df = frame(
        "delivery_attempts",
        *(dict(zip(("id", "id_message_del", "response"), row)) for row in attempts),
    )
    messages_df = frame("messages", make_message(1), make_message(2), make_message(3))
    failed_df = messages.delivery_failed_detail(
        messages_df, deliveries_df, attempts_df, frame("invoices"), JULY_SELECTION
    )
    assert by_key(failed_df, "delivery_id", "response") == {10: None, 13: "new"}


def test_local_time_detail_reports_are_ordered_by_utc(spark, rough_dir):
    created_by_id = {
        row["id"]: row["created_date_time"]
        for row in read_stored_rows(rough_dir, "messages")
    }
    for report in (rejected_detail, delivery_failed_detail):
        times = [
            created_by_id[row.message_id] or datetime.max
            for row in report(spark, rough_dir).collect()
        ]
        assert times == sorted(times, reverse=True)


def test_reason_share_denominator_includes_reasons_outside_top_n(frame):
    reasons = ["b", "b", "a", "a", None, "", "", "c"]
    rows = [
        make_message(i, message_state="REJECTED", rejected_reason=r)
        for i, r in enumerate(reasons)
    ]
    ranking_df = traffic.failure_reason_ranking(
        frame("messages", *rows), frame("deliveries"), frame("delivery_attempts"), top=2
    )
    assert by_key(ranking_df, "position", "reason", "share") == {
        1: ("(none)", 3 / 8),
        2: ("a", 2 / 8),
    }


def test_sender_count_deduplicates_across_months_and_ignores_empty_senders(frame):
    august = {"offset_date_time": None, "created_date_time": datetime(2024, 8, 1)}
    messages_df = frame(
        "messages",
        make_message(1, sender_value="0151:7", document_id=""),
        make_message(2, sender_value="0151:"),
        make_message(3, sender_value="7", document_id="a", **august),
        make_message(4, sender_value="8", offset_date_time=None),
    )
    estimates_df = traffic.distinct_senders_approx(messages_df)
    assert by_key(estimates_df, "period", "message_count", "senders", "documents") == {
        "2024-07": (2, 1, 1),
        "2024-08": (1, 1, 1),
        "all": (3, 1, 2),
    }


def test_estimates_stay_accurate_when_cardinality_far_exceeds_sketch_registers(frame):
    document_ids = explode(sequence(lit(1), lit(300_000)).cast("array<string>"))
    messages_df = frame("messages", make_message(1)).withColumn(
        "document_id", document_ids
    )
    estimate = traffic.distinct_senders_approx(messages_df).first().documents
    assert estimate == pytest.approx(300_000, rel=0.05)


def test_distinct_estimates_are_close_to_the_exact_counts(spark, data_dir):
    exact_counts = run_sql(
        data_dir,
        """
        SELECT legal_entity_id, period, count(*) AS messages,
               count(DISTINCT nullif(sender, '')) AS senders,
               count(DISTINCT document_id) AS documents
        FROM (
            SELECT *, coalesce(offset_date_time, created_date_time) AS sent,
                   coalesce(string_split(sender_value, ':')[2], sender_value) AS sender,
                   unnest([strftime(sent, '%Y-%m'), 'all']) AS period
            FROM messages
        )
        WHERE legal_entity_id IS NOT NULL AND sent IS NOT NULL
        GROUP BY ALL
        """,
    )
    expected = {row[:2]: row[2:] for row in to_multiset(exact_counts.to_pylist())}
    actual = {
        row[:2]: row[2:] for row in distinct_senders_approx(spark, data_dir).collect()
    }
    assert actual.keys() == expected.keys()
    for key, (count, *estimates) in actual.items():
        assert count == expected[key][0]
        for estimate, exact_count in zip(estimates, expected[key][1:]):
            assert abs(estimate - exact_count) <= max(2, 0.05 * exact_count)
