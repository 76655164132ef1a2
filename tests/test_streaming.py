"""Incremental jobs: increments, restarts and out-of-order runs give the one-shot result."""

from pyspark.sql import functions as F
from pyspark.sql.window import Window

from desklake.operators.runs import latest_run
from desklake.plans.risk import type_risk_summary
from desklake.streaming import pnl_history, risk_ingest


def _write_parts(df, folder, parts, order_col):
    ordered = df.withColumn("__part", F.ntile(parts).over(Window.orderBy(order_col)))
    for i in range(1, parts + 1):
        ordered.where(F.col("__part") == i).drop("__part").coalesce(1).write.mode("overwrite").parquet(f"{folder}/part{i}")


def test_risk_ingest_restarts_exactly_once(spark, data_dir, tmp_path):
    raw = spark.read.parquet(f"{data_dir}/sf0.001/risk_summary_raw.parquet")
    src, typed, cp = str(tmp_path / "src"), str(tmp_path / "typed"), str(tmp_path / "cp")
    parts = raw.randomSplit([1.0, 1.0, 1.0], seed=5)
    for i, p in enumerate(parts[:2]):
        p.coalesce(1).write.parquet(f"{src}/b{i}")
    glob = f"{src}/*"
    risk_ingest.ingest_risk_summary(spark, glob, typed, cp, max_files_per_trigger=1, schema=raw.schema)
    risk_ingest.ingest_risk_summary(spark, glob, typed, cp, schema=raw.schema)   # restart, nothing new
    parts[2].coalesce(1).write.parquet(f"{src}/b2")
    risk_ingest.ingest_risk_summary(spark, glob, typed, cp, schema=raw.schema)   # restart, one new file
    got = spark.read.parquet(typed)
    want = type_risk_summary(raw)
    assert got.count() == want.count() == raw.count()
    assert got.select("source_file", "line_number").distinct().count() == raw.select("source_file", "line_number").distinct().count()
    assert got.exceptAll(want.select(*got.columns)).count() == 0


def test_pnl_stream_ignores_arrival_order(spark, data_dir, tmp_path):
    pnl = spark.read.parquet(f"{data_dir}/sf0.01/pnl_portfolio.parquet")
    src = str(tmp_path / "src")
    # Newest runs arrive first, older runs and late restatements later, in several increments.
    _write_parts(pnl, src, 4, F.col("run_datetime").desc_nulls_first())
    root = str(tmp_path / "job")
    for _ in range(2):
        pnl_history.merge_pnl_stream(spark, f"{src}/*", f"{root}/typed", f"{root}/history", f"{root}/cp",
                                     max_files_per_trigger=1, schema=pnl.schema)
    got = pnl_history.read_history(spark, f"{root}/history", pnl.schema).drop("hist_datetime")
    want = latest_run(pnl.where("reval_date is not null and run_datetime is not null"), ["reval_date"], "run_datetime")
    cols = ["run_datetime", "reval_date", "portfolio", "dtd_usd_and_adj"]
    assert got.count() == want.count()
    assert got.select(cols).exceptAll(want.select(cols)).count() == 0
