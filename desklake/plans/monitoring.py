"""Load monitoring: row counts per feed and run, and restatements of days already loaded."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from desklake.operators.aggregates import count_by
from desklake.operators.history import as_utc
from desklake.operators.restatements import restatements, run_counts
from desklake.plans.risk import risk_summary_typed
from desklake.sources.tables import read_table


def feed_dates(spark: SparkSession, base: str) -> dict[str, tuple[DataFrame, str, str]]:
    """Each monitored feed with its valuation-date and run-time columns (typed where the feed is raw)."""
    return {
        "risk_summary_raw": (risk_summary_typed(spark, base), "analysis_date", "run_datetime"),
        "pnl_portfolio": (read_table(spark, base, "pnl_portfolio"), "reval_date", "run_datetime"),
        "deal_pnl": (read_table(spark, base, "deal_pnl"), "reval_date", "run_datetime"),
        "physical_exposure": (read_table(spark, base, "physical_exposure"), "current_cob_date", "run_datetime"),
    }


def ingestion_tracker(spark: SparkSession, base: str,
                      created_at: dt.datetime = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)) -> DataFrame:
    """Row count per feed, run time and valuation date, stamped with the report's creation time."""
    parts = [df.select(F.lit(name).alias("feed"), F.col(run).alias("run_datetime"), F.col(d).alias("valuation_date"))
             for name, (df, d, run) in feed_dates(spark, base).items()]
    counts = count_by(reduce(lambda a, b: a.unionByName(b), parts), ["feed", "run_datetime", "valuation_date"])
    return counts.withColumn("created_at", F.lit(as_utc(created_at)).cast("timestamp"))


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _split(df: DataFrame, run_col: str, loaded_before: dt.datetime) -> tuple[DataFrame, DataFrame]:
    cut = F.lit(as_utc(loaded_before)).cast("timestamp")
    return df.where(F.col(run_col) < cut), df.where(F.col(run_col) >= cut)


def restatement_report_of(feeds: dict[str, tuple[DataFrame, str, str]], loaded_before: dt.datetime,
                          report_date: dt.date) -> DataFrame:
    """Restatements across feeds: runs received since ``loaded_before`` that are later than a run
    loaded before it for the same day. The per-feed run counts are unioned first, so one small
    join serves every feed."""
    loaded, incoming = [], []
    for name, (df, date_col, run_col) in feeds.items():
        old, new = _split(df, run_col, loaded_before)
        loaded.append(run_counts(old, date_col, run_col, name))
        incoming.append(run_counts(new, date_col, run_col, name))
    return restatements(_union(loaded), _union(incoming), report_date)


def restatement_report(spark: SparkSession, base: str,
                       loaded_before: dt.datetime = dt.datetime(2023, 1, 24, tzinfo=dt.timezone.utc),
                       report_date: dt.date = dt.date(2023, 1, 24)) -> DataFrame:
    """Every later run restating a day already loaded, per feed."""
    return restatement_report_of(feed_dates(spark, base), loaded_before, report_date)


def restatement_detect(spark: SparkSession, base: str,
                       loaded_before: dt.datetime = dt.datetime(2023, 1, 24, tzinfo=dt.timezone.utc),
                       report_date: dt.date = dt.date(2023, 1, 24)) -> DataFrame:
    """Restatements of the portfolio P&L feed."""
    feeds = {"pnl_portfolio": (read_table(spark, base, "pnl_portfolio"), "reval_date", "run_datetime")}
    return restatement_report_of(feeds, loaded_before, report_date)


# ---- reference SQL (DuckDB, tables registered as views under their names) ------------------

def _typed_risk_sql() -> str:
    from desklake.plans.risk import RISK_SUMMARY_TYPED_SQL
    return RISK_SUMMARY_TYPED_SQL


_FEEDS_SQL = f"""
WITH f AS (
  SELECT 'risk_summary_raw' AS feed, run_datetime, analysis_date AS valuation_date FROM ({_typed_risk_sql()})
  UNION ALL SELECT 'pnl_portfolio', run_datetime, reval_date FROM pnl_portfolio
  UNION ALL SELECT 'deal_pnl', run_datetime, reval_date FROM deal_pnl
  UNION ALL SELECT 'physical_exposure', run_datetime, current_cob_date FROM physical_exposure)"""

INGESTION_TRACKER_SQL = _FEEDS_SQL + """
SELECT feed, run_datetime, valuation_date, count(*) AS row_count, TIMESTAMPTZ '2025-01-01 00:00:00+00' AS created_at
FROM f GROUP BY ALL"""

_RESTATEMENTS = """
, c AS (SELECT feed, valuation_date, run_datetime, run_datetime < TIMESTAMPTZ '2023-01-24 00:00:00+00' AS loaded,
               count(*) AS n
        FROM f WHERE valuation_date IS NOT NULL AND run_datetime IS NOT NULL GROUP BY ALL)
SELECT i.feed, i.valuation_date AS reval_date, i.run_datetime AS incoming_run, i.n AS incoming_rows,
       o.run_datetime AS loaded_run, o.n AS loaded_rows,
       'run ' || strftime(i.run_datetime, '%Y-%m-%d %H:%M:%S') || ' restates ' || i.valuation_date || ' already loaded by run ' ||
       strftime(o.run_datetime, '%Y-%m-%d %H:%M:%S') AS message, DATE '2023-01-24' AS report_date
FROM c i JOIN c o ON i.feed = o.feed AND i.valuation_date = o.valuation_date AND NOT i.loaded AND o.loaded
 AND i.run_datetime > o.run_datetime"""

RESTATEMENT_REPORT_SQL = _FEEDS_SQL + _RESTATEMENTS
RESTATEMENT_DETECT_SQL = """
WITH f AS (SELECT 'pnl_portfolio' AS feed, run_datetime, reval_date AS valuation_date FROM pnl_portfolio)""" + _RESTATEMENTS
