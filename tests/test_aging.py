from __future__ import annotations

import math
from collections import defaultdict
from datetime import date, datetime, timedelta
from decimal import Decimal

from duebook.operators import aging
from duebook.operators.selection import Selection
from duebook.queries.payments import payment_time_quantiles
from tests.support import to_multiset, by_key, read_stored_rows

AS_OF = date(2024, 4, 15)
DEFAULT_INVOICE = {
    "paid_status": "Unpaid",
    "payment_due_date": AS_OF,
    "access_point_received_date": datetime(2024, 1, 1),
    "total_invoice_amount": Decimal("1000.00"),
}


def make_received_invoices(frame, *invoices):
    """Build messages and invoices DataFrames with one message per invoice and IDs starting at 0."""
    ids = range(len(invoices))
    return (
        frame(
            "messages",
            *({"id": i, "attached_invoice_id": i, "legal_entity_id": 1} for i in ids),
        ),
        frame("invoices", *({**DEFAULT_INVOICE, "id": i, **invoices[i]} for i in ids)),
    )


def test_delay_counts_whole_days_past_payment_term(frame):
    intervals = [
        (datetime(2024, 1, 1), datetime(2024, 1, 16)),
        (datetime(2024, 1, 1, 23), datetime(2024, 1, 7, 1)),
        (datetime(2024, 1, 1), datetime(2024, 1, 6)),
        (datetime(2024, 4, 1, 12), None),
        # Starts in the daylight saving time gap of the session time zone.
        (datetime(2024, 3, 10, 2, 30), datetime(2024, 3, 17, 2, 30)),
    ]
    invoices = [
        {"access_point_received_date": start, "erp_date_paid": end}
        for start, end in intervals
    ]
    penalties = aging.late_payment_flat_penalty(
        *make_received_invoices(frame, *invoices), Selection(), AS_OF, Decimal("0.10")
    )
    assert by_key(penalties, "message_id", "delay_days", "penalty") == {
        0: (10, Decimal("2.74")),
        1: (0, Decimal("0.00")),
        2: (None, None),
        3: (8, Decimal("2.19")),
        4: (2, Decimal("0.55")),
    }


def test_buckets_change_after_zero_and_five_days(frame):
    invoices = [
        {"payment_due_date": AS_OF - timedelta(days_overdue)}
        for days_overdue in (6, 5, 1, 0)
    ]
    invoices.append({"payment_due_date": date(2020, 1, 1), "paid_status": "Paid"})
    invoices.append({"paid_status": None})
    counts = aging.payment_aging(
        *make_received_invoices(frame, *invoices), Selection(), AS_OF
    )
    assert by_key(counts, "bucket", "invoice_count") == {
        "Overdue > 5 days": 1,
        "Overdue": 2,
        "Upcoming / Paid": 2,
    }


def test_invoice_is_open_after_receipt_through_payment_date(frame):
    invoice = {
        "payment_due_date": date(2024, 2, 27),
        "erp_date_paid": datetime(2024, 4, 1),
    }
    months = [date(2024, month, 1) for month in range(1, 6)]
    history = aging.payment_aging_history(
        *make_received_invoices(frame, invoice), months
    )
    assert to_multiset(history, "as_of", "bucket") == to_multiset(
        zip(months[1:4], ["Upcoming", "Overdue", "Overdue > 5 days"])
    )


def test_days_to_pay_excludes_unpaid_invoices_and_payments_before_receipt(frame):
    payment_times = [
        datetime(2024, 1, 1),
        datetime(2024, 1, 6),
        datetime(2024, 1, 6, 12),
    ]
    invoices = [
        {"erp_date_paid": paid_at}
        for paid_at in (*payment_times, datetime(2023, 1, 1), None)
    ]
    quantiles = aging.payment_time_quantiles(*make_received_invoices(frame, *invoices))
    assert to_multiset(quantiles) == to_multiset([(1, 3, 2, 5.0, 5.5, 5.5)])


def test_quantile_rank_error_is_within_one_percent(spark, data_dir):
    invoices = {row["id"]: row for row in read_stored_rows(data_dir, "invoices")}
    days_to_pay = defaultdict(dict)
    for message in read_stored_rows(data_dir, "messages"):
        invoice = invoices.get(message["attached_invoice_id"], {})
        start = invoice.get("access_point_received_date")
        end = invoice.get("erp_date_paid")
        if message["legal_entity_id"] is not None and start and end and start <= end:
            days_to_pay[message["legal_entity_id"]][invoice["id"]] = (
                end - start
            ) / timedelta(days=1)

    rows = payment_time_quantiles(spark, data_dir).collect()
    assert {row.legal_entity_id for row in rows} == days_to_pay.keys()
    for entity_id, count, on_time_count, *estimates in rows:
        values = sorted(days_to_pay[entity_id].values())
        assert (count, on_time_count) == (
            len(values),
            sum(value <= 5 for value in values),
        )
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            min_rank = max(math.floor((quantile - 0.01) * count), 1)
            max_rank = min(math.ceil((quantile + 0.01) * count), count)
            assert values[min_rank - 1] <= estimate <= values[max_rank - 1]
