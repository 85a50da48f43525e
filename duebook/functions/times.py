"""Column expressions for dates and timestamps.

Timestamps are `timestamp_ntz` values in UTC. No expression converts to a timezone-aware timestamp,
so results do not depend on the session or system time zone.
"""

from __future__ import annotations

from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    convert_timezone,
    expr,
    extract,
    lit,
    make_dt_interval,
    month,
    sequence,
    transform,
    trunc,
    when,
    year,
)


def to_naive_datetime(moment: date | datetime) -> datetime:
    """Return a naive datetime. Dates become midnight, and aware datetimes are converted to UTC."""
    if not isinstance(moment, datetime):
        return datetime.combine(moment, time())
    return moment.astimezone(UTC).replace(tzinfo=None) if moment.tzinfo else moment


def timestamp_literal(moment: date | datetime) -> Column:
    """Return a `timestamp_ntz` literal."""
    return expr(f"TIMESTAMP_NTZ '{to_naive_datetime(moment)}'")


def day(moment: date | datetime) -> Column:
    """Return a `date` literal."""
    return expr(f"DATE '{to_naive_datetime(moment).date()}'")


def days(count: Column | int) -> Column:
    """Return an interval of `count` 24-hour days."""
    return (
        expr(f"INTERVAL {count} DAY")
        if isinstance(count, int)
        else make_dt_interval(count)
    )


def to_local_time(utc_timestamp: Column | str, time_zone: str) -> Column:
    """Convert a UTC timestamp to local time in `time_zone`, accounting for daylight saving."""
    return convert_timezone(lit("UTC"), lit(time_zone), utc_timestamp)


def whole_days_between(start: Column, end: Column) -> Column:
    """Count complete 24-hour periods, unlike `datediff`, which counts calendar day boundaries."""
    return extract(lit("DAY"), end - start).cast("long")


def days_between(start: Column, end: Column) -> Column:
    """Return the elapsed time in fractional 24-hour days."""
    seconds = (end - start).cast("decimal(20,6)").cast("double")
    return seconds / timedelta(days=1).total_seconds()


def month_starts(start_date: Column, end_date: Column) -> Column:
    """Return the first day of each month overlapping the inclusive range; null if it is reversed."""
    first_month = trunc(start_date, "month")
    month_diff = (
        (year(end_date) - year(start_date)) * 12 + month(end_date) - month(start_date)
    )
    months = transform(
        sequence(lit(0), month_diff), lambda n: add_months(first_month, n)
    )
    return when(start_date <= end_date, months)
