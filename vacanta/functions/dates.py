"""Timestamp and UTC date helpers, independent of the session and system time zones."""

from collections.abc import Iterable
from datetime import UTC, date, datetime, time, timedelta
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_MINUTE = 60_000_000
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

_DATE_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"[T ]\d\d:\d\d:\d\d(?:\.\d+)?"
_TIMEZONE_PATTERN = r"(?:Z|[+-]\d\d:?\d\d)"


def parse_instant(text: Column) -> Column:
    """Parse an ISO 8601 date or timestamp, defaulting to UTC. Return null for invalid input.

    A plain Spark cast would also accept "2024" or a time without a date, and would default to
    the session time zone, so the format is validated and the zone made explicit first.
    """
    value = F.trim(text)
    suffix = (
        F.when(value.rlike(rf"{_DATE_PATTERN}{_TIME_PATTERN}{_TIMEZONE_PATTERN}\z"), "")
        .when(value.rlike(rf"{_DATE_PATTERN}{_TIME_PATTERN}\z"), "Z")
        .when(value.rlike(rf"{_DATE_PATTERN}\z"), "T00:00:00Z")
    )
    return F.concat(value, suffix).try_cast("timestamp")


def floor_div(dividend: Column, divisor: int) -> Column:
    """Perform exact integer division, rounding toward negative infinity."""
    return F.call_function(
        "div", dividend - F.pmod(dividend, F.lit(divisor)), F.lit(divisor)
    )


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the microseconds from ``start`` to ``end``, negative if ``end`` is earlier."""
    return F.unix_micros(end) - F.unix_micros(start)


def to_utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        floor_div(F.unix_micros(timestamp), MICROS_PER_DAY).cast("int")
    )


def is_on_utc_dates(column: str, dates: Iterable[date]) -> Column:
    """Check whether a timestamp falls on any of the UTC ``dates``. Supports predicate pushdown."""
    starts = [datetime.combine(day, time(), UTC) for day in dates]
    predicates = [
        (F.col(column) >= start) & (F.col(column) < start + timedelta(1))
        for start in starts
    ]
    return reduce(or_, predicates, F.lit(False))


def utc_period_start(timestamp: Column | str, unit: str) -> Column:
    """Return the first day of the timestamp's UTC "week" (Monday), "month" or "quarter"."""
    return F.trunc(to_utc_date(timestamp), unit)


def format_instant(timestamp: Column | str) -> Column:
    """Format a timestamp as an ISO 8601 UTC string that round-trips through ``parse_instant``."""
    since_epoch = F.unix_micros(timestamp) * F.expr("INTERVAL '0.000001' SECOND")
    timestamp_ntz = F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'") + since_epoch
    return F.concat(
        F.translate(timestamp_ntz.cast("string"), " ", "T"), F.lit("+00:00")
    )
