"""Date repair and calendar arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from refinery.functions.casts import parse_date


def repair_partial_date(c: Column) -> Column:
    """Order date from text: a trimmed value of exactly seven characters (``YYYY-MM``) is read as
    the first day of that month; anything else must be a full date (see ``parse_date``)."""
    t = F.trim(c)
    return parse_date(F.when(F.length(t) == 7, F.concat(t, F.lit("-01"))).otherwise(t))


def year_of(d: Column) -> Column:
    """Calendar year of a date, as int."""
    return F.year(d)


def day_of_week(d: Column) -> Column:
    """Day of week numbered 0 = Sunday to 6 = Saturday (Spark's dayofweek counts Sunday as 1)."""
    return F.dayofweek(d) - F.lit(1)


def date_series(start: Column, end: Column) -> Column:
    """Every date from start to end, both included, as an array; empty when start is after end."""
    return F.when(start <= end, F.sequence(start, end)).otherwise(F.array().cast("array<date>"))


def _weekdays_before(n: Column) -> Column:
    # Weekdays among the first n days counted from a Monday: 5 per whole week plus at most 5.
    r = F.pmod(n, F.lit(7))
    return ((n - r) / F.lit(7)).cast("int") * F.lit(5) + F.least(r, F.lit(5))


def business_days(start: Column, end: Column) -> Column:
    """Number of Monday-to-Friday dates d with start <= d <= end; no holidays; 0 when end is
    before start.

    A closed form instead of a day-by-day count: with n(d) the number of days since Monday
    1969-12-29, the answer is W(n(end) + 1) - W(n(start)) where W(n) counts the weekdays among
    the first n days.  It costs a few integer operations per row, whatever the span.
    """
    n_start = F.unix_date(start) + F.lit(3)
    n_end = F.unix_date(end) + F.lit(3)
    return F.greatest(_weekdays_before(n_end + F.lit(1)) - _weekdays_before(n_start), F.lit(0))
