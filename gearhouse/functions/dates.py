"""Date parsing and date arithmetic as column expressions.

Text dates are parsed only when their shape matches, so junk such as ``n/a`` or an ISO date in a
day-month-year column becomes NULL instead of raising under ANSI mode.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_MONTH_YEAR = r"^[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}$"
COMPACT_DATE = r"^[0-9]{8}$"
ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _iso_text_to_date(year: Column, month: Column, day: Column) -> Column:
    """Assemble ``yyyy-MM-dd`` from parts and cast it; an impossible day gives NULL.

    Spark's own date cast is several times faster than pattern-based parsing, and the shape
    checks in front of it make it accept exactly the formats named here.
    """
    return F.concat_ws("-", year, F.lpad(month, 2, "0"), F.lpad(day, 2, "0")).try_cast("date")


def parse_day_month_year(c: Column | str) -> Column:
    """``d-M-yyyy`` text (one- or two-digit day and month) to a date; anything else NULL."""
    c = _col(c)
    parts = F.split(c, "-")
    return F.when(
        c.rlike(DAY_MONTH_YEAR),
        _iso_text_to_date(parts.getItem(2), parts.getItem(1), parts.getItem(0)),
    )


def _compact_to_date(text: Column) -> Column:
    return _iso_text_to_date(F.substring(text, 1, 4), F.substring(text, 5, 2), F.substring(text, 7, 2))


def parse_compact_or_iso(c: Column | str) -> Column:
    """``yyyyMMdd`` or ``yyyy-MM-dd`` text to a date; anything else NULL."""
    c = _col(c)
    return F.when(c.rlike(COMPACT_DATE), _compact_to_date(c)).when(
        c.rlike(ISO_DATE), c.try_cast("date")
    )


def parse_iso(c: Column | str) -> Column:
    """``yyyy-MM-dd`` text to a date; anything else NULL."""
    c = _col(c)
    return F.when(c.rlike(ISO_DATE), c.try_cast("date"))


def date_code_to_date(c: Column | str) -> Column:
    """An integer ``yyyyMMdd`` code to a date; other lengths and impossible days NULL."""
    text = _col(c).cast("string")
    return F.when(text.rlike(COMPACT_DATE), _compact_to_date(text))


def date_literal(day: _dt.date | str) -> Column:
    return F.lit(day if isinstance(day, str) else day.isoformat()).cast("date")


def completed_years(start: Column | str, end: Column | str) -> Column:
    """Whole years from ``start`` to ``end``: the year difference, less one when the end's month
    and day come before the start's (so 2000-02-29 to 2001-02-28 is 0)."""
    start, end = _col(start), _col(end)
    earlier_in_year = _month_day(end) < _month_day(start)
    return (F.year(end) - F.year(start) - F.when(earlier_in_year, 1).otherwise(0)).cast("int")


def _month_day(d: Column) -> Column:
    return F.month(d) * 100 + F.dayofmonth(d)


def completed_months(start: Column | str, end: Column | str) -> Column:
    """Whole months from ``start`` to ``end``: the month difference, less one when the end's day
    of month comes before the start's."""
    start, end = _col(start), _col(end)
    months = (F.year(end) * 12 + F.month(end)) - (F.year(start) * 12 + F.month(start))
    return (months - F.when(F.dayofmonth(end) < F.dayofmonth(start), 1).otherwise(0)).cast("int")
