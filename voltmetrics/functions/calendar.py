"""Calendar attributes of a date: period starts, labels, ISO weeks, hours in a month.

All builders take and return ``DateType`` columns (a timestamp input is cast to
its date), so results never depend on the session time zone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def month_start(col: Column | str) -> Column:
    return F.trunc(F.to_date(_c(col)), "month")


def week_start(col: Column | str) -> Column:
    """Monday of the week holding the date."""
    return F.trunc(F.to_date(_c(col)), "week")


def year_start(col: Column | str) -> Column:
    return F.trunc(F.to_date(_c(col)), "year")


def weekday_monday_one(col: Column | str) -> Column:
    """Day of week with Monday = 1 ... Sunday = 7 (``dayofweek`` starts on Sunday)."""
    return F.weekday(_c(col)) + F.lit(1)


def iso_week_number(col: Column | str) -> Column:
    """ISO-8601 week number as two digits, e.g. ``03``."""
    return F.lpad(F.weekofyear(_c(col)).cast("string"), 2, "0")


def month_abbrev(col: Column | str) -> Column:
    """English three-letter month, e.g. ``Jan``."""
    return F.date_format(_c(col), "MMM")


def month_abbrev_year(col: Column | str) -> Column:
    """Month and two-digit year, e.g. ``Jan-25``."""
    return F.date_format(_c(col), "MMM-yy")


def year_month_dash(col: Column | str) -> Column:
    """``2025-01``."""
    return F.date_format(_c(col), "yyyy-MM")


def year_month_compact(col: Column | str) -> Column:
    """``202501``."""
    return F.date_format(_c(col), "yyyyMM")


def iso_week_label(year: Column, week2: Column) -> Column:
    """``2025 - S 03``; the year is the calendar year, not the ISO year."""
    return F.concat(year.cast("string"), F.lit(" - S "), week2)


def hours_in_month(col: Column | str) -> Column:
    """Days in the month of the date times 24."""
    return (F.dayofmonth(F.last_day(_c(col))) * F.lit(24)).cast("int")


def week_rank(col: Column | str, anchor: Column | str) -> Column:
    """Whole weeks elapsed since ``anchor`` plus one; empty weeks leave gaps."""
    return (F.floor(F.datediff(_c(col), _c(anchor)) / F.lit(7)) + F.lit(1)).cast("int")


def date_literal(value: dt.date) -> Column:
    return F.lit(value).cast("date")


def ntz_literal(value: dt.datetime | dt.date) -> Column:
    """A ``TIMESTAMP_NTZ`` literal, independent of the session time zone."""
    if not isinstance(value, dt.datetime):
        value = dt.datetime(value.year, value.month, value.day)
    return F.expr(f"TIMESTAMP_NTZ'{value.isoformat(sep=' ')}'")


def since_year(col: Column | str, year: int, kind: str = "timestamp_ntz") -> Column:
    """``col`` on or after 1 January of ``year``.

    Written as a range predicate, not ``year(col) >= N``, so that it reaches
    Parquet row-group statistics and JDBC ``WHERE`` clauses; nulls fall out.
    """
    start = dt.date(year, 1, 1)
    lit = date_literal(start) if kind == "date" else ntz_literal(start)
    return _c(col) >= lit


def first_of_month(value: dt.date) -> dt.date:
    return value.replace(day=1)


def add_months(value: dt.date, months: int) -> dt.date:
    index = value.year * 12 + value.month - 1 + months
    return dt.date(index // 12, index % 12 + 1, 1)


def days_in_month(value: dt.date) -> int:
    return (add_months(value, 1) - first_of_month(value)).days
