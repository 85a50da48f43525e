from __future__ import annotations

import random
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from duebook.operators import interest
from duebook.operators.selection import Selection
from tests.support import by_key

AS_OF = date(2024, 4, 15)

# No rate covers 11 and 12 April.
RATES = [
    (date(2024, 1, 1), date(2024, 3, 31), Decimal("0.0003")),
    (date(2024, 4, 1), date(2024, 4, 10), Decimal("0.0004")),
    (date(2024, 4, 13), date(2024, 6, 30), Decimal("0.0005")),
]

# Move ID -> (amount, source, receipt month and day, payment date, purchase order ID).
MOVES = {
    1: ("1000.00", "e-invoice", (3, 24), date(2024, 4, 2), 1),
    2: ("2000.00", "ocr", (3, 19), None, 2),
    3: ("50.00", "e-invoice", (2, 1), date(2024, 2, 7), None),
    4: ("-50.00", "e-invoice", (2, 1), date(2024, 2, 7), 3),
    5: ("500.00", "e-invoice", (4, 10), None, None),
    6: ("500.00", "ocr", (3, 1), date(2024, 3, 10), None),
}


def make_rate_table(frame, periods):
    columns = ("start_date", "end_date", "daily_rate")
    return frame("lookups", *(dict(zip(columns, period)) for period in periods))


def get_late_moves(frame, report_filter):
    defaults = {
        "company_id": 1,
        "partner_id": 1,
        "move_type": "in_invoice",
        "state": "posted",
    }
    moves, vouchers = [], []
    for key, (amount, source, received_on, paid_on, order_id) in MOVES.items():
        payment_fields = {
            "amount_total": Decimal(amount),
            "external_payment_date": paid_on,
        }
        reference_fields = {
            "id": key,
            "voucher_id": key,
            "invoice_type_e_invoice": source,
        }
        moves.append(
            {
                **defaults,
                **payment_fields,
                **reference_fields,
                "payment_state": "not_paid",
            }
        )
        vouchers.append(
            {
                "id": key,
                "create_date": datetime(2024, *received_on, 23),
                "order_number_id": order_id,
            }
        )
    return interest.find_late_moves(
        frame("ledger_moves", *moves),
        frame("vouchers", *vouchers),
        frame("partners", {"id": 1, "name": "Example"}),
        frame(
            "purchase_orders",
            {"id": 1, "name": "PO-1"},
            {"id": 2, "name": "PO-2"},
            {"id": 3},
        ),
        report_filter,
        AS_OF,
    )


def test_interest_follows_rate_changes_skips_gaps_and_rounds_half_away_from_zero(frame):
    interest_df = interest.late_payment_daily_interest(
        get_late_moves(frame, Selection()),
        make_rate_table(frame, RATES),
        frame("purchase_orders"),
        frame("lookups"),
    )
    assert by_key(interest_df, "move_id", "delay_days", "interest") == {
        1: (4, Decimal("1.40")),
        2: (5, Decimal("4.60")),
        3: (1, Decimal("0.02")),
        4: (1, Decimal("-0.02")),
    }


def test_interest_is_split_at_month_boundaries(frame):
    monthly_df = interest.interest_accrual_by_month(
        get_late_moves(frame, Selection()),
        make_rate_table(frame, RATES),
        frame("lookups"),
    )
    assert by_key(monthly_df, "month", "invoice_count", "delay_days", "interest") == {
        date(2024, 2, 1): (2, 2, Decimal("0.00")),
        date(2024, 3, 1): (1, 2, Decimal("0.60")),
        date(2024, 4, 1): (2, 7, Decimal("5.40")),
    }


def test_order_filter_keeps_listed_orders_and_moves_without_an_order(frame):
    late_moves_df = get_late_moves(frame, Selection(po_numbers=["PO-1"]))
    assert sorted(row.move_id for row in late_moves_df.collect()) == [1, 3]


@pytest.mark.parametrize("max_inline", [100, 0], ids=["inlined", "joined"])
def test_accrual_equals_sum_of_daily_interest(spark, frame, max_inline):
    rng = random.Random(1)

    def make_period(max_days):
        start = date(2024, 1, 1) + timedelta(rng.randrange(500))
        return start, start + timedelta(rng.randrange(max_days))

    rates = [
        (*make_period(60), Decimal(rng.randrange(10**7)).scaleb(-10)) for _ in range(10)
    ]
    rates += [
        rates[0],
        (*make_period(90), None),
        (date(2024, 5, 9), date(2024, 5, 1), Decimal(1)),
    ]
    amounts = [
        Decimal("9999999999999999.99"),
        Decimal("-0.01"),
        Decimal("123.45"),
        None,
    ]
    late_periods = [(key, *make_period(45), rng.choice(amounts)) for key in range(200)]

    expected = {}
    for key, first_day, last_day, amount in late_periods:
        late_days = (
            first_day + timedelta(n) for n in range((last_day - first_day).days + 1)
        )
        daily_rates = [
            rate
            for day in late_days
            for start, end, rate in rates
            if start <= day <= end
        ]
        daily_interest = [
            amount * rate for rate in daily_rates if None not in (amount, rate)
        ]
        if daily_rates:
            expected[key] = (
                len(daily_rates),
                sum(daily_interest) if daily_interest else None,
            )

    schema = "id long, first_day date, last_day date, amount_total decimal(18,2)"
    open_ended_rate = (date(2024, 1, 1), None, Decimal(1))
    accrued_df = interest.accrue_interest(
        spark.createDataFrame(late_periods, schema),
        make_rate_table(frame, [*rates, open_ended_rate]),
        max_inline,
    )
    assert by_key(accrued_df, "id", "delay_days", "accrued") == expected
