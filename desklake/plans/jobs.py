"""Scheduled jobs: each computes its outputs and writes them where a data team keeps them.

Every function takes the session, the folder holding the stored input tables and an output root
(a shared location on a cluster). Tables are replaced whole, histories merged by valuation date
rewriting only the touched partitions, and each job returns the paths it wrote.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from desklake.operators import history, runs
from desklake.plans import feeds, pnl, risk
from desklake.session import new_job_dir
from desklake.sources import feed_files
from desklake.sources.loads import TYPED
from desklake.sources.tables import read_table


def _replace(df, path: str) -> str:
    df.write.mode("overwrite").parquet(path)
    return path


def portfolio_pnl_job(spark: SparkSession, base: str, out: str, rebuild_start: dt.date = pnl.REBUILD_START) -> dict:
    """Replace the current table (latest runs of the window) and the transformed table."""
    raw = read_table(spark, base, "pnl_portfolio")
    lo, hi = runs.window_bounds(None, rebuild=True, flush_start=rebuild_start)
    current = runs.latest_run(raw.where(F.col("reval_date").between(F.lit(lo), F.lit(hi))), ["reval_date"], "run_datetime")
    transformed = pnl.pnl_by_portfolio_of(current, read_table(spark, base, "portfolio_attributes"), lo=None)
    return {"current": _replace(current, f"{out}/pnl_portfolio_current"),
            "transformed": _replace(transformed, f"{out}/pnl_portfolio_transformed")}


def dashboards_job(spark: SparkSession, base: str, out: str) -> dict:
    """Replace the approvals and movers dashboard tables (one transform feeds both)."""
    transformed = pnl.pnl_by_portfolio_of(read_table(spark, base, "pnl_portfolio"),
                                          read_table(spark, base, "portfolio_attributes")).cache()
    allowed = read_table(spark, base, "bench_allow")
    try:
        return {"approvals": _replace(pnl.bench_approvals_of(transformed, allowed), f"{out}/pnl_bench_approvals"),
                "movers": _replace(pnl.report_order_of(pnl.portfolio_movers_of(transformed, allowed)),
                                   f"{out}/pnl_portfolio_movers")}
    finally:
        transformed.unpersist()


def views_job(spark: SparkSession, base: str, out: str) -> dict:
    """Replace the latest (2 newest dates) and recent (12 newest dates) views of the P&L history."""
    hist = pnl.pnl_history(spark, base)
    return {"latest": _replace(runs.top_dates(hist, 2, "reval_date"), f"{out}/pnl_portfolio_latest"),
            "recent": _replace(runs.top_dates(hist, 12, "reval_date"), f"{out}/pnl_portfolio_recent")}


def deal_pnl_job(spark: SparkSession, base: str, out: str, loaded_at: dt.datetime) -> dict:
    """Replace the transformed deal table and merge it into the deal history by valuation date."""
    transformed = pnl.pnl_by_deal_of(read_table(spark, base, "deal_pnl"), read_table(spark, base, "counterparties"),
                                     read_table(spark, base, "portfolio_attributes"))
    path = _replace(transformed, f"{out}/deal_pnl_transformed")
    stored = spark.read.parquet(path)
    history.store_merge(stored, f"{out}/deal_pnl_history", ["valuation_date"], "run_datetime", loaded_at)
    return {"transformed": path, "history": f"{out}/deal_pnl_history"}


def forward_curves_job(spark: SparkSession, base: str, out: str, loaded_at: dt.datetime) -> dict:
    """Bring the typed curve table and its logs in line with the curve files, then merge the latest runs
    into the curve history by valuation date."""
    store = feeds.feed_store(spark, f"{out}/feeds", feeds.CURVE_FEED)
    store.load(feed_files.in_folder(read_table(spark, base, "feed_files"), feeds.CURVE_FEED))
    typed = store.read(TYPED).drop("path", "record_number")
    history.store_merge(typed, f"{out}/forward_curves_history", ["valuation_date"], "run_datetime", loaded_at)
    return {"typed": store.root, "history": f"{out}/forward_curves_history"}


def exposure_monthly_job(spark: SparkSession, base: str, out: str) -> dict:
    """Replace the monthly exposure table."""
    return {"monthly": _replace(risk.exposure_monthly(spark, base), f"{out}/exposure_monthly")}


def exposure_history_job(spark: SparkSession, base: str, out: str, loaded_at: dt.datetime) -> dict:
    """Merge the conformed risk of the latest runs into its history by valuation date."""
    from desklake.plans.exposure import exposure_conformed_of
    conformed = exposure_conformed_of(spark, base)
    history.store_merge(conformed, f"{out}/exposure_conformed_history", ["valuation_date"], "run_datetime", loaded_at)
    return {"history": f"{out}/exposure_conformed_history"}


def limits_history_job(spark: SparkSession, base: str, out: str, loaded_at: dt.datetime) -> dict:
    """Merge the combined and the limits exposure into their histories by valuation date and
    source (date partitions; a source missing from a rerun keeps its rows)."""
    from desklake.plans.desk_exposure import exposure_combined
    from desklake.plans.exposure import for_limits
    combined = _replace(exposure_combined(spark, base), f"{out}/exposure_combined")
    stored = spark.read.parquet(combined)
    keys = ["valuation_date", "source"]
    history.store_merge(stored, f"{out}/exposure_combined_history", keys, "run_datetime", loaded_at,
                        partition_keys=["valuation_date"])
    # The merge reads its batch several times, so the limits rows are computed once and stored.
    limits = _replace(for_limits(stored, read_table(spark, base, "limit_parameters")), f"{out}/exposure_for_limits")
    history.store_merge(spark.read.parquet(limits), f"{out}/exposure_for_limits_history", keys, "run_datetime", loaded_at,
                        partition_keys=["valuation_date"])
    return {"combined": combined, "combined_history": f"{out}/exposure_combined_history", "limits": limits,
            "limits_history": f"{out}/exposure_for_limits_history"}


#: Load time stamped on the sample history jobs below.
SAMPLE_LOADED_AT = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)


def _read_history(spark: SparkSession, path: str):
    return history.read_history(spark, path)


def deal_pnl_history(spark: SparkSession, base: str) -> DataFrame:
    """Transformed deal P&L merged into a fresh deal history by valuation date; returns the history."""
    paths = deal_pnl_job(spark, base, new_job_dir(spark, "deal_pnl_history"), SAMPLE_LOADED_AT)
    return _read_history(spark, paths["history"])


def forward_curves_history(spark: SparkSession, base: str) -> DataFrame:
    """Typed forward curves rebuilt from all files and merged into a fresh curve history."""
    paths = forward_curves_job(spark, base, new_job_dir(spark, "forward_curves_history"), SAMPLE_LOADED_AT)
    return _read_history(spark, paths["history"])


def exposure_for_limits_history(spark: SparkSession, base: str) -> DataFrame:
    """Limits exposure merged into a fresh history by valuation date and source."""
    paths = limits_history_job(spark, base, new_job_dir(spark, "exposure_for_limits_history"), SAMPLE_LOADED_AT)
    return _read_history(spark, paths["limits_history"])
