"""Run-versioned snapshots: keep the latest run of each date, restrict to the newest dates.

A source delivers whole runs per valuation date; a later run restates the day and replaces every
row of the earlier one, even rows it no longer carries. The latest run is found by aggregating the
run time per key (a partial, map-side aggregate of two columns) and semi-joining the facts to that
small key table, broadcast after a size check. The facts themselves are never shuffled, so a date
or portfolio holding a third of all rows costs no more than any other.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from desklake.operators.joins import null_safe_on, sized_broadcast

_MAX = "__latest_run"


def latest_run(df: DataFrame, keys: list[str], run_col: str) -> DataFrame:
    """Every row whose ``run_col`` equals the greatest run of its key group.

    NULL keys form their own group; rows with a NULL run never survive; all rows tied on the
    latest run survive, repeated rows included.
    """
    latest = (df.where(F.col(run_col).isNotNull())
              .groupBy(*keys).agg(F.max(run_col).alias(_MAX)))
    latest = sized_broadcast(latest)
    cond = null_safe_on(df, latest, keys) & (df[run_col] == latest[_MAX])
    return df.join(latest, cond, "left_semi")


def latest_run_between(df: DataFrame, date_col: str, run_col: str,
                       lo: dt.date | str, hi: dt.date | str) -> DataFrame:
    """Latest run per date among dates strictly between ``lo`` and ``hi``."""
    lo = lo if isinstance(lo, dt.date) else dt.date.fromisoformat(lo)
    hi = hi if isinstance(hi, dt.date) else dt.date.fromisoformat(hi)
    inside = df.where((F.col(date_col) > F.lit(lo)) & (F.col(date_col) < F.lit(hi)))
    return latest_run(inside, [date_col], run_col)


def top_dates(df: DataFrame, n: int, date_col: str) -> DataFrame:
    """All rows of the ``n`` newest distinct non-NULL dates present (not the last n calendar days)."""
    newest = (df.select(date_col).where(F.col(date_col).isNotNull()).distinct()
              .orderBy(F.col(date_col).desc()).limit(n))
    # At most n rows by construction, so the broadcast needs no further check.
    return df.join(F.broadcast(newest), date_col, "left_semi")


def distinct_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    """Distinct key tuples a batch touches; NULL is a value of its own."""
    return df.select(*keys).distinct()


def date_window(df: DataFrame, date_col: str, as_of: dt.date | str | None = None, lookback: int = 3,
                rebuild: bool = False, flush_start: dt.date | str = dt.date(2019, 1, 2),
                flush_years: int = 3) -> DataFrame:
    """Rows whose date lies in the daily window ``[as_of - lookback, as_of]`` or, when
    ``rebuild``, in ``[flush_start, flush_start + flush_years years]``; both ends inclusive.
    NULL dates are dropped. The window never reads the clock."""
    lo, hi = window_bounds(as_of, lookback, rebuild, flush_start, flush_years)
    return df.where(F.col(date_col).between(F.lit(lo), F.lit(hi)))


def window_bounds(as_of: dt.date | str | None, lookback: int = 3, rebuild: bool = False,
                  flush_start: dt.date | str = dt.date(2019, 1, 2), flush_years: int = 3) -> tuple[dt.date, dt.date]:
    if rebuild:
        start = flush_start if isinstance(flush_start, dt.date) else dt.date.fromisoformat(flush_start)
        try:
            end = start.replace(year=start.year + flush_years)
        except ValueError:  # 29 February into a non-leap year
            end = start.replace(year=start.year + flush_years, day=28)
        return start, end
    if as_of is None:
        raise ValueError("the daily window needs an explicit as_of date")
    as_of = as_of if isinstance(as_of, dt.date) else dt.date.fromisoformat(as_of)
    return as_of - dt.timedelta(days=lookback), as_of
