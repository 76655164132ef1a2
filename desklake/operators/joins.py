"""Join helpers: broadcast a side only after its size has been checked."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from desklake.session import delete_at_exit, new_job_dir

#: Rows a lookup or key table may hold and still be broadcast to every executor.
BROADCAST_MAX_ROWS = 2_000_000


def sized_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Return ``broadcast(df)`` when ``df`` has at most ``max_rows`` rows, else ``df`` unchanged.

    The side is written to a fresh folder of the shared location and read back, so it is computed once
    and never again served to a later query whose sources have grown, as a cached plan would be. The folder
    is deleted when the program ends. Above
    the bound the planner falls back to a shuffle join, where adaptive execution splits skewed keys.
    """
    path = new_job_dir(df.sparkSession, "join_keys")
    df.write.parquet(path)
    delete_at_exit(df.sparkSession, path)
    stored = df.sparkSession.read.schema(df.schema).parquet(path)
    return F.broadcast(stored) if stored.count() <= max_rows else stored


def null_safe_on(left: DataFrame, right: DataFrame, keys: list[str], right_keys: list[str] | None = None) -> Column:
    """Join condition where NULL keys match each other (``<=>``)."""
    right_keys = right_keys or keys
    return reduce(lambda a, b: a & b, [left[l].eqNullSafe(right[r]) for l, r in zip(keys, right_keys)])


def in_force(date: Column, start: Column, end: Column, null_start_open: bool = True) -> Column:
    """``start <= date <= end`` with a NULL end unbounded; a NULL start is unbounded or never matches."""
    lower = (start.isNull() | (start <= date)) if null_start_open else (start.isNotNull() & (start <= date))
    return date.isNotNull() & lower & (end.isNull() | (date <= end))
