"""Clock and calendar expressions.

Timestamps carry no time zone (``timestamp_ntz``), so every expression here is
independent of the session time zone. Reporting times are passed in as literals
so that Catalyst can fold them and push date bounds down to the scan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000.0


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ts_literal(value: dt.datetime | str) -> Column:
    """A ``timestamp_ntz`` literal from a naive datetime or ``YYYY-MM-DD HH:MM:SS`` text."""
    text = value.isoformat(sep=" ") if isinstance(value, dt.datetime) else str(value)
    return F.lit(text).cast("timestamp_ntz")


def date_literal(value: dt.date | str) -> Column:
    text = value.isoformat() if isinstance(value, dt.date) else str(value)
    return F.lit(text).cast("date")


def midnight(d: Column) -> Column:
    """Start of a calendar date as a ``timestamp_ntz``."""
    return d.cast("timestamp_ntz")


def elapsed_days(start: Column | str, end: Column | str) -> Column:
    """Fractional days from ``start`` to ``end`` at microsecond precision (double)."""
    return F.timestamp_diff("MICROSECOND", _col(start), _col(end)) / F.lit(MICROS_PER_DAY)


def micros(ts: Column | str) -> Column:
    """Microseconds since 1970 as a long, whatever the session's time zone."""
    return F.timestamp_diff("MICROSECOND", ts_literal("1970-01-01 00:00:00"), _col(ts))


def round_half_even_int(x: Column) -> Column:
    """Round a double half to even and return an int; NULL stays NULL."""
    return F.bround(x, 0).cast("int")


def on_days(ts: Column | str, first: Column, last: Column) -> Column:
    """True when the calendar date of ``ts`` lies in ``first .. last`` (both included).

    Written as a half-open timestamp range so a literal bound can reach the scan
    as a pushed filter instead of wrapping the column in a conversion.
    """
    t = _col(ts)
    return (t >= midnight(first)) & (t < midnight(F.date_add(last, 1)))


def month_start(ts: Column | str) -> Column:
    """First day of the calendar month of a timestamp or date."""
    return F.trunc(_col(ts).cast("date"), "month")


def six_month_start(today: Column) -> Column:
    """First day of the month six months before ``today``."""
    return F.trunc(F.add_months(today, -6), "month")
