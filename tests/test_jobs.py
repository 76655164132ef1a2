"""Scheduled jobs write their tables, and merges stay idempotent."""

import datetime as dt

from desklake.plans import jobs, pnl

LOADED = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def test_jobs_write_their_tables(spark, data_dir, tmp_path):
    base, out = f"{data_dir}/sf0.001", str(tmp_path)
    written = {}
    written.update(jobs.portfolio_pnl_job(spark, base, out))
    written.update(jobs.dashboards_job(spark, base, out))
    written.update(jobs.views_job(spark, base, out))
    written.update(jobs.exposure_monthly_job(spark, base, out))
    deal = jobs.deal_pnl_job(spark, base, out, LOADED)
    jobs.deal_pnl_job(spark, base, out, LOADED)
    curves = jobs.forward_curves_job(spark, base, out, LOADED)
    for path in written.values():
        assert spark.read.parquet(path).count() >= 0
    approvals = spark.read.parquet(written["approvals"])
    assert approvals.count() == pnl.pnl_bench_approvals(spark, base).count()
    transformed = spark.read.parquet(deal["transformed"])
    assert spark.read.parquet(deal["history"]).count() == transformed.where("valuation_date is not null").count()
    assert spark.read.parquet(curves["history"]).count() > 0


def test_exposure_history_jobs(spark, data_dir, tmp_path):
    base, out = f"{data_dir}/sf0.001", str(tmp_path)
    first = jobs.exposure_history_job(spark, base, out, LOADED)
    jobs.exposure_history_job(spark, base, out, LOADED)
    assert spark.read.parquet(first["history"]).count() > 0
    paths = jobs.limits_history_job(spark, base, out, LOADED)
    combined = spark.read.parquet(paths["combined"])
    assert spark.read.parquet(paths["combined_history"]).count() == combined.count()
    assert spark.read.parquet(paths["limits_history"]).count() > 0
    limits = spark.read.parquet(paths["limits"])
    assert spark.read.parquet(paths["limits_history"]).select(limits.columns).exceptAll(limits).isEmpty()


def test_ingest_jobs_write_nothing_without_new_input(spark, data_dir, tmp_path):
    from desklake.plans import feeds, risk
    files = spark.read.parquet(f"{data_dir}/sf0.001/feed_files.parquet")
    out = str(tmp_path)
    stores = feeds.load_feeds(spark, files, out)
    deals = stores[feeds.DEAL_FEED]
    assert deals.read("typed").count() == feeds.deal_changes_typed(spark, f"{data_dir}/sf0.001").count()
    held = {feed: {r.part for r in store.manifest().collect()} for feed, store in stores.items()}
    again = feeds.load_feeds(spark, files, out)
    assert held == {feed: {r.part for r in store.manifest().collect()} for feed, store in again.items()}
    raw = spark.read.parquet(f"{data_dir}/sf0.001/risk_summary_raw.parquet")
    assert risk.append_risk_summary_typed(raw, f"{out}/risk_typed")
    assert not risk.append_risk_summary_typed(raw.where("false"), f"{out}/risk_typed")
    assert spark.read.parquet(f"{out}/risk_typed").count() == raw.count()
