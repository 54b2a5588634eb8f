"""Calendar expressions over wall-clock (``timestamp_ntz``) columns.

All of them stay inside Spark's built-in, code-generated expressions.  Dates
are taken with a plain cast to ``date``, which for ``timestamp_ntz`` involves
no time zone, so results never depend on the session zone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from civicflow.functions._cols import ColumnOrName, col

# Inclusive month-day bounds of the three named seasons, as MMDD numbers.
# Anything outside them (including 02-29 and nulls) is winter.
SEASON_BOUNDS = (
    ("spring", 320, 620),
    ("summer", 621, 921),
    ("fall", 922, 1220),
)
WINTER = "winter"


def calendar_date(c: ColumnOrName) -> Column:
    """The calendar date of a wall-clock timestamp, with no zone shift."""
    return col(c).cast("date")


def month_day(c: ColumnOrName) -> Column:
    """Zero-padded ``MM-dd`` text of the timestamp's calendar date; null stays null."""
    return F.date_format(calendar_date(c), "MM-dd")


def month_day_number(c: ColumnOrName) -> Column:
    """Month-day as the number ``MMDD`` (03-20 is 320); null stays null."""
    d = calendar_date(c)
    return F.month(d) * 100 + F.dayofmonth(d)


def season(c: ColumnOrName) -> Column:
    """Season of a timestamp by its month-day, bounds inclusive.

    A null timestamp falls through every range and is therefore winter.
    Comparing the month-day as a number gives the same answer as comparing
    the ``MM-dd`` text, without formatting a string per row.
    """
    md = month_day_number(c)
    expr = None
    for name, low, high in SEASON_BOUNDS:
        cond = md.between(low, high)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr.otherwise(F.lit(WINTER))


def days_between(end: ColumnOrName, start: ColumnOrName) -> Column:
    """Whole calendar days from ``start`` to ``end``: midnights crossed, may be negative."""
    return F.datediff(calendar_date(end), calendar_date(start))


def hours_between(end: ColumnOrName, start: ColumnOrName) -> Column:
    """Exact hours from ``start`` to ``end`` as a double (90 minutes is 1.5).

    The difference is taken between wall-clock values, so no daylight-saving
    shift of the session zone enters it.
    """
    micros = F.timestamp_diff("MICROSECOND", col(start), col(end))
    return micros.cast("double") / F.lit(3_600_000_000.0)


def year_of(c: ColumnOrName) -> Column:
    """Calendar year of the timestamp's date; null stays null."""
    return F.year(calendar_date(c))


def year_month(c: ColumnOrName) -> Column:
    """``yyyy-MM`` text of the timestamp's calendar date."""
    return F.date_format(calendar_date(c), "yyyy-MM")


def hour_start(c: ColumnOrName) -> Column:
    """The wall-clock timestamp truncated to its hour, as ``timestamp_ntz``, zone free."""
    ts = col(c)
    d = calendar_date(ts)
    return F.make_timestamp_ntz(F.year(d), F.month(d), F.dayofmonth(d), F.hour(ts), F.lit(0), F.lit(0))


def wall_clock(value: dt.datetime) -> Column:
    """A constant ``timestamp_ntz``; a plain literal would be an instant of the session zone."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


EPOCH = dt.datetime(1970, 1, 1)


def epoch_micros(c: ColumnOrName) -> Column:
    """Microseconds from 1970-01-01 00:00 to a wall-clock timestamp, zone free."""
    return F.timestamp_diff("MICROSECOND", wall_clock(EPOCH), col(c))


def from_epoch_micros(c: ColumnOrName) -> Column:
    """The wall-clock ``timestamp_ntz`` lying ``c`` microseconds after 1970-01-01 00:00."""
    return F.timestamp_add("MICROSECOND", col(c), wall_clock(EPOCH))
