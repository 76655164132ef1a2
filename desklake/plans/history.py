"""History jobs for the portfolio P&L feed: rebuild, replay, daily merge with refreshed views."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from desklake.operators import history, runs
from desklake.plans.pnl import pnl_by_portfolio_of
from desklake.sources.tables import read_table

HISTORY_COLUMNS = ["run_datetime", "reval_date", "portfolio", "dtd_usd_and_adj", "hist_datetime"]
LATEST_VIEW_DATES, RECENT_VIEW_DATES = 2, 12


def history_rebuild(spark: SparkSession, base: str, flush_start: dt.date = dt.date(2023, 1, 2),
                    loaded_at: dt.datetime = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)) -> DataFrame:
    """Rows a full rebuild writes: the latest run of every date of the rebuild window, stamped."""
    pnl = runs.date_window(read_table(spark, base, "pnl_portfolio"), "reval_date", rebuild=True, flush_start=flush_start)
    return history.rebuild_history(pnl, ["reval_date"], "run_datetime", loaded_at).select(*HISTORY_COLUMNS)


def history_replay(spark: SparkSession, base: str) -> DataFrame:
    """History after replaying every run day of the feed in order through the merge."""
    pnl = read_table(spark, base, "pnl_portfolio").where(F.col("reval_date").isNotNull())
    return history.replay_history(pnl, ["reval_date"], "run_datetime").select(*HISTORY_COLUMNS)


def publish_views(spark: SparkSession, history_path: str, latest_path: str, recent_path: str,
                  date_col: str = "valuation_date", schema=None) -> None:
    """Replace the latest (2 newest dates) and recent (12 newest dates) views of a history partitioned by date."""
    for n, path in ((LATEST_VIEW_DATES, latest_path), (RECENT_VIEW_DATES, recent_path)):
        history.newest_dates(spark, history_path, n, date_col, schema).write.mode("overwrite").parquet(path)


def merge_and_publish(spark: SparkSession, transformed_batch: DataFrame, history_path: str, latest_path: str,
                      recent_path: str, loaded_at: dt.datetime) -> None:
    """Merge a transformed batch into the history (only touched dates rewritten), then refresh views."""
    schema = history.with_stamp(transformed_batch.schema)
    history.store_merge(transformed_batch, history_path, ["valuation_date"], "run_datetime", loaded_at)
    publish_views(spark, history_path, latest_path, recent_path, schema=schema)


def pnl_portfolio_daily_job(spark: SparkSession, base: str, out_root: str, as_of: dt.date,
                            loaded_at: dt.datetime, lookback: int = 3) -> DataFrame:
    """The daily job: transform the runs of the daily window, merge them into the history under
    ``out_root``, refresh the latest and recent views, and return the history."""
    pnl = runs.date_window(read_table(spark, base, "pnl_portfolio"), "reval_date", as_of, lookback)
    batch = pnl_by_portfolio_of(pnl, read_table(spark, base, "portfolio_attributes"), lo=None)
    merge_and_publish(spark, batch, f"{out_root}/history", f"{out_root}/latest", f"{out_root}/recent", loaded_at)
    return history.read_history(spark, f"{out_root}/history", history.with_stamp(batch.schema))


# ---- reference SQL (DuckDB, tables registered as views under their names) ------------------

HISTORY_REBUILD_SQL = """
SELECT run_datetime, reval_date, portfolio, dtd_usd_and_adj, TIMESTAMPTZ '2025-01-01 00:00:00+00' AS hist_datetime
FROM pnl_portfolio WHERE reval_date BETWEEN DATE '2023-01-02' AND DATE '2026-01-02'
QUALIFY run_datetime = max(run_datetime) OVER (PARTITION BY reval_date)"""

#: Replay computed literally: every run day merged in order, each replacing the dates it touches.
HISTORY_REPLAY_SQL = """
WITH r AS (SELECT *, CAST(run_datetime AS DATE) AS run_day FROM pnl_portfolio
           WHERE run_datetime IS NOT NULL AND reval_date IS NOT NULL),
last_day_of AS (SELECT reval_date, max(run_day) AS run_day FROM r GROUP BY reval_date),
k AS (SELECT r.* FROM r JOIN last_day_of USING (reval_date, run_day)
      QUALIFY run_datetime = max(run_datetime) OVER (PARTITION BY reval_date))
SELECT run_datetime, reval_date, portfolio, dtd_usd_and_adj,
       CAST(run_day + INTERVAL 1 DAY AS TIMESTAMPTZ) AS hist_datetime
FROM k"""
