"""Calendar expressions: quarter and season labels, month bounds, liquid window, weekdays."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Label of a liquid delivery and of one outside the window.
LIQUID = "Liquid Window"
ILLIQUID = "Outside Liquid Window"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def date_lit(value: dt.date | str) -> Column:
    return F.lit(value if isinstance(value, dt.date) else dt.date.fromisoformat(value))


def quarter_label(d: Column | str) -> Column:
    """``'2019 Q3'``: the year, a space, ``Q`` and the calendar quarter; NULL for a NULL date."""
    d = _c(d)
    return F.concat(F.year(d).cast("string"), F.lit(" Q"), F.quarter(d).cast("string"))


def season_label(d: Column | str) -> Column:
    """Gas season: April to September is ``'<year> S'``; October to March is ``'<year of October> W'``."""
    d = _c(d)
    m = F.month(d)
    year = F.when(m <= 3, F.year(d) - 1).otherwise(F.year(d)).cast("string")
    return F.when(d.isNotNull(), F.concat(year, F.when((m >= 4) & (m <= 9), F.lit(" S")).otherwise(F.lit(" W"))))


def month_label(d: Column | str, sep: str = "-") -> Column:
    """English month abbreviation and year, e.g. ``'Sep-2023'`` (or ``'Sep 2023'`` with ``sep=' '``)."""
    return F.date_format(_c(d), f"MMM{sep}yyyy")


def year_label(d: Column | str) -> Column:
    return F.year(_c(d)).cast("string")


def month_start(d: Column | str) -> Column:
    return F.trunc(_c(d), "month")


def month_end(d: Column | str) -> Column:
    return F.last_day(_c(d))


def liquid_window(start: Column | str, valuation_date: Column | str, months: int = 36) -> Column:
    """``Liquid Window`` when delivery starts before the first day of month ``months + 1`` after the
    valuation month (that is, by the end of month ``months``); otherwise, NULLs included, outside."""
    cutoff = F.add_months(F.trunc(_c(valuation_date), "month"), months + 1)
    return F.when(_c(start) < cutoff, F.lit(LIQUID)).otherwise(F.lit(ILLIQUID))


def _weekdays_before(d: Column) -> Column:
    # Monday-to-Friday days from Monday 1970-01-05 up to, not including, d.
    x = F.datediff(d, F.lit(dt.date(1970, 1, 5)))
    return F.floor(x / 7) * 5 + F.least(F.pmod(x, F.lit(7)), F.lit(5))


def weekday_count(start: Column | str, end: Column | str) -> Column:
    """Monday-to-Friday days in ``[start, end]``; 0 when reversed; NULL when either is NULL."""
    start, end = _c(start), _c(end)
    n = _weekdays_before(F.date_add(end, 1)) - _weekdays_before(start)
    # greatest() skips NULLs, so a missing bound is handled before it.
    return F.when(start.isNotNull() & end.isNotNull(), F.greatest(n, F.lit(0))).cast("int")


def active_status(end: Column | str, as_of: dt.date | str, strict: bool = False, inactive=None) -> Column:
    """``'Active'`` while ``end`` has not passed ``as_of`` (``>=``, or ``>`` when ``strict``)."""
    end = _c(end)
    cond = end > date_lit(as_of) if strict else end >= date_lit(as_of)
    return F.when(cond, F.lit("Active")).otherwise(F.lit(inactive).cast("string"))


def months_touched(start: Column | str, end: Column | str) -> Column:
    """Array of the first days of every month the inclusive interval touches; empty when reversed
    or NULL, so ``explode`` gives no rows for such intervals."""
    start, end = _c(start), _c(end)
    return F.when(
        start.isNotNull() & end.isNotNull() & (start <= end),
        F.sequence(F.trunc(start, "month"), F.trunc(end, "month"), F.expr("INTERVAL 1 MONTH")),
    ).otherwise(F.array().cast("array<date>"))
