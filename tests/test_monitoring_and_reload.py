"""Restatement detection and incremental-or-full reloads on hand-built rows."""

import datetime as dt

from pyspark.sql import functions as F

from desklake.operators.restatements import restatements, run_counts
from desklake.plans.monitoring import restatement_report_of
from desklake.sources.listing import incremental_or_full, load_plan

D = dt.date


def ts(*a):
    return dt.datetime(*a, tzinfo=dt.timezone.utc)


def test_restatement_pairs(spark):
    rows = [(D(2023, 6, 1), ts(2023, 6, 2, 1)), (D(2023, 6, 1), ts(2023, 6, 2, 1)), (D(2023, 6, 1), ts(2023, 6, 2, 9)),
            (D(2023, 6, 1), ts(2023, 7, 20, 1)), (D(2023, 6, 2), ts(2023, 7, 3, 1)), (None, ts(2023, 7, 3, 1)),
            (D(2023, 6, 5), ts(2023, 6, 6, 1)), (D(2023, 6, 5), None)]
    df = spark.createDataFrame(rows, "reval_date date, run_datetime timestamp")
    feeds = {"pnl": (df, "reval_date", "run_datetime")}
    out = restatement_report_of(feeds, ts(2023, 7, 1), D(2023, 7, 1)).collect()
    got = sorted((str(r.reval_date), r.incoming_run.day, r.incoming_rows, r.loaded_run.hour, r.loaded_rows) for r in out)
    # The late run of 1 June restates both earlier runs of that day; 2 June and 5 June have no loaded/incoming pair.
    assert got == [("2023-06-01", 20, 1, 1, 2), ("2023-06-01", 20, 1, 9, 1)]
    assert all(r.feed == "pnl" and r.message and r.report_date == D(2023, 7, 1) for r in out)


def test_incoming_run_must_be_later(spark):
    loaded = run_counts(spark.createDataFrame([(D(2023, 6, 1), ts(2023, 8, 1))], "d date, r timestamp"), "d", "r", "f")
    incoming = run_counts(spark.createDataFrame([(D(2023, 6, 1), ts(2023, 7, 2))], "d date, r timestamp"), "d", "r", "f")
    assert restatements(loaded, incoming, D(2023, 7, 1)).count() == 0


def _listing(spark, rows):
    return spark.createDataFrame(rows, "path string, size bigint, modified timestamp")


def test_load_plan_and_reload(spark, tmp_path):
    t = ts(2023, 1, 1)
    prev = _listing(spark, [("/a", 1, t), ("/b", 2, t)])
    only_new = _listing(spark, [("/a", 1, t), ("/b", 2, t), ("/c", 3, t)])
    plan = {r.path: (r.status, r.mode) for r in load_plan(only_new, prev).collect()}
    assert plan == {"/a": ("unchanged", "append"), "/b": ("unchanged", "append"), "/c": ("new", "append")}
    changed = _listing(spark, [("/a", 9, t), ("/c", 3, t)])
    plan = {r.path: (r.status, r.mode) for r in load_plan(changed, prev).collect()}
    assert plan == {"/a": ("changed", "full"), "/b": ("removed", "full"), "/c": ("new", "full")}

    out = str(tmp_path / "out")
    assert incremental_or_full(only_new, prev, _times_ten, out) == "append"
    assert sorted(r.path for r in spark.read.parquet(out).collect()) == ["/c"]
    assert incremental_or_full(changed, prev, _times_ten, out) == "full"
    assert sorted(r.path for r in spark.read.parquet(out).collect()) == ["/a", "/c"]


def _times_ten(files):
    return files.select("path", (F.col("size") * 10).alias("size10"))
