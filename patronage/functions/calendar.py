"""Calendar expressions: week numbers, padded month names, weekday names and
minute differences, as built-in Spark expressions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# English weekday names in Spark's dayofweek numbering, Sunday = 1.
WEEKDAY_NAMES = ("Sunday", "Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def sunday_week_number(d: Column | str) -> Column:
    """Week of the year with weeks starting on Sunday; days before the year's first
    Sunday are week 0, so values run 0-53.  Years are not distinguished."""
    d = _col(d)
    return F.floor((F.dayofyear(d) + 7 - F.dayofweek(d)) / 7).cast("bigint")


def padded_month_name(d: Column | str, width: int = 9) -> Column:
    """English month name right-padded with spaces, e.g. 'May      '."""
    return F.rpad(F.date_format(_col(d), "MMMM"), width, " ")


def weekday_name(day_number: Column | str) -> Column:
    """English weekday name for a dayofweek number (1 = Sunday)."""
    names = F.array(*[F.lit(n) for n in WEEKDAY_NAMES])
    return F.try_element_at(names, _col(day_number).cast("int"))


def whole_minutes_between(start: Column | str, end: Column | str) -> Column:
    """Whole minutes from ``start`` to ``end``, truncated toward zero."""
    return F.timestamp_diff("MINUTE", _col(start), _col(end))




def in_year(d: Column | str, year: int) -> Column:
    """``d`` falls in calendar ``year``; written as a range so Parquet can skip."""
    d = _col(d)
    return (d >= F.lit(dt.date(year, 1, 1))) & (d < F.lit(dt.date(year + 1, 1, 1)))


def after_year(d: Column | str, year: int) -> Column:
    """``d`` falls in a year later than ``year``."""
    return _col(d) >= F.lit(dt.date(year + 1, 1, 1))


def as_date(value: str | dt.date) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(value)
