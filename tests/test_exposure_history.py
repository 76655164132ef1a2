"""The conformed exposure history: only restated dates are rewritten, and a merge can be repeated."""

import datetime as dt

from pyspark.sql import functions as F

from desklake.operators.history import read_history
from desklake.plans.exposure import merge_conformed_history
from desklake.plans.risk import risk_summary_typed


def test_a_merge_rewrites_only_its_dates(spark, data_dir, tmp_path):
    base, path = f"{data_dir}/sf0.001", tmp_path / "history"
    lookups = [spark.read.parquet(f"{base}/{n}.parquet") for n in ("unit_conversions", "counterparties", "portfolio_attributes")]
    typed = risk_summary_typed(spark, base)
    merge = lambda rows, year: merge_conformed_history(rows, *lookups, str(path), dt.datetime(year, 1, 1, tzinfo=dt.timezone.utc))
    files = lambda: {f: f.stat().st_mtime_ns for f in path.rglob("*.parquet")}
    stamps = lambda: {r.valuation_date: (r.hist_datetime.year, r.n) for r in read_history(spark, str(path)).groupBy("valuation_date").agg(
        F.max("hist_datetime").alias("hist_datetime"), F.count("*").alias("n")).collect()}
    merge(typed, 2024)
    first, before = stamps(), files()
    day = max(first)
    merge(typed.where(F.col("analysis_date") == F.lit(day)), 2025)
    again = stamps()
    assert again[day] == (2025, first[day][1]) and {d: v for d, v in again.items() if d != day} == {d: v for d, v in first.items() if d != day}
    kept = {f: t for f, t in before.items() if f"valuation_date={day}" not in str(f)}
    assert kept and kept.items() <= files().items()
    merge(typed.where(F.col("analysis_date") == F.lit(day)), 2025)
    merge(typed.where("false"), 2026)
    assert stamps() == again
