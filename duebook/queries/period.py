"""The reporting period of the standard reports: the 2024-25 financial year, as of 10 July 2025."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

from duebook.operators.selection import Selection

FINANCIAL_YEAR = Selection(start=date(2024, 7, 1), end=date(2025, 7, 1))
AS_OF = date(2025, 7, 10)
ANNUAL_PENALTY_RATE = Decimal("0.10")

# The exclusive end of each month in the financial year, i.e. the first day of the next month.
MONTH_ENDS = (
    *(date(2024, month, 1) for month in range(8, 13)),
    *(date(2025, month, 1) for month in range(1, 8)),
)

# The late-payment model is trained on data before this date and evaluated on later data.
MODEL_CUTOFF = date(2025, 3, 1)
