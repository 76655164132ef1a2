"""Latest run, top dates, date window and history merges on small hand-built rows."""

import datetime as dt
import os

from pyspark.sql import functions as F

from desklake.operators import history, runs

D = dt.date
T = dt.datetime


def ts(*a):
    return T(*a, tzinfo=dt.timezone.utc)


SCHEMA = "valuation_date date, hist_datetime timestamp, source string, value int"


def test_latest_run_by_date_and_source(spark):
    # Four sources load, then three of them reload: three new rows and one old row survive.
    rows = [(D(2020, 1, 1), ts(2020, 1, 2), s, 1) for s in "ABCD"] + \
           [(D(2020, 1, 1), ts(2020, 1, 3), s, 2) for s in "ABC"]
    df = spark.createDataFrame(rows, SCHEMA)
    by_source = runs.latest_run(df, ["valuation_date", "source"], "hist_datetime")
    assert sorted((r.source, r.value) for r in by_source.collect()) == [("A", 2), ("B", 2), ("C", 2), ("D", 1)]
    by_date = runs.latest_run(df, ["valuation_date"], "hist_datetime")
    assert sorted(r.source for r in by_date.collect()) == ["A", "B", "C"]


def test_latest_run_ties_nulls_and_repeats(spark):
    rows = [(None, ts(2020, 1, 2), "A", 1), (None, ts(2020, 1, 1), "B", 1),
            (D(2020, 1, 1), None, "C", 1), (D(2020, 1, 1), ts(2020, 1, 5), "D", 1),
            (D(2020, 1, 1), ts(2020, 1, 5), "D", 1), (D(2020, 1, 1), ts(2020, 1, 4), "E", 1)]
    out = runs.latest_run(spark.createDataFrame(rows, SCHEMA), ["valuation_date"], "hist_datetime")
    assert sorted(r.source for r in out.collect()) == ["A", "D", "D"]


def test_top_dates_counts_dates_present(spark):
    rows = [(D(2020, 1, 1), None, "A", 1), (D(2020, 1, 5), None, "A", 1), (D(2020, 1, 5), None, "B", 1),
            (D(2020, 1, 9), None, "A", 1), (None, None, "Z", 1)]
    df = spark.createDataFrame(rows, SCHEMA)
    assert runs.top_dates(df, 1, "valuation_date").count() == 1
    assert runs.top_dates(df, 2, "valuation_date").count() == 3
    assert runs.top_dates(df, 10, "valuation_date").count() == 4


def test_window_bounds():
    assert runs.window_bounds(D(2019, 1, 1), lookback=12) == (D(2018, 12, 20), D(2019, 1, 1))
    assert runs.window_bounds(None, rebuild=True, flush_start=D(2020, 1, 2)) == (D(2020, 1, 2), D(2023, 1, 2))


def _uneven(spark):
    old = spark.createDataFrame([(D(2020, 1, 2), ts(2020, 1, 3), "power", 1), (D(2020, 1, 2), ts(2020, 1, 3), "gas", 1)],
                                SCHEMA)
    new = spark.createDataFrame([(D(2020, 1, 1), ts(2020, 1, 4), "power", 2), (D(2020, 1, 1), ts(2020, 1, 4), "gas", 2),
                                 (D(2020, 1, 2), ts(2020, 1, 4), "power", 2)], SCHEMA)
    return old, new


def test_merge_by_date_and_by_source(spark):
    old, new = _uneven(spark)
    by_date = history.merge_history(old, new, ["valuation_date"], "hist_datetime", ts(2020, 2, 1))
    assert sorted((str(r.valuation_date), r.source, r.value) for r in by_date.collect()) == [
        ("2020-01-01", "gas", 2), ("2020-01-01", "power", 2), ("2020-01-02", "power", 2)]
    by_source = history.merge_history(old, new, ["valuation_date", "source"], "hist_datetime", ts(2020, 2, 1))
    assert sorted((str(r.valuation_date), r.source, r.value) for r in by_source.collect()) == [
        ("2020-01-01", "gas", 2), ("2020-01-01", "power", 2), ("2020-01-02", "gas", 1), ("2020-01-02", "power", 2)]


def test_merge_twice_equals_once(spark):
    old, new = _uneven(spark)
    once = history.merge_history(old, new, ["valuation_date"], "hist_datetime", ts(2020, 2, 1))
    twice = history.merge_history(once, new, ["valuation_date"], "hist_datetime", ts(2020, 2, 1))
    assert sorted(once.collect()) == sorted(twice.collect())


def _files_under(path):
    out = {}
    for root, _, files in os.walk(path):
        for f in files:
            if f.endswith(".parquet"):
                p = os.path.join(root, f)
                out[p] = os.path.getmtime(p)
    return out


def test_stored_merge_rewrites_only_touched_dates(spark, tmp_path):
    path = str(tmp_path / "history")
    old, new = (df.withColumnRenamed("hist_datetime", "run") for df in _uneven(spark))
    extra = spark.createDataFrame([(D(2020, 1, 3), ts(2020, 1, 4), "coal", 7)], SCHEMA).withColumnRenamed("hist_datetime", "run")
    history.store_rebuild(old.unionByName(extra), path, ["valuation_date"], "run", ts(2020, 1, 10))
    before = _files_under(path)
    assert history.store_merge(new, path, ["valuation_date"], "run", ts(2020, 2, 1))
    after = _files_under(path)
    untouched = [p for p in before if "valuation_date=2020-01-03" in p]
    assert untouched and all(after.get(p) == before[p] for p in untouched)
    assert not any("valuation_date=2020-01-02" in p for p in set(before) & set(after))
    stored = history.read_history(spark, path, history.with_stamp(new.schema))
    assert sorted((str(r.valuation_date), r.source) for r in stored.collect()) == [
        ("2020-01-01", "gas"), ("2020-01-01", "power"), ("2020-01-02", "power"), ("2020-01-03", "coal")]
    empty = new.where(F.lit(False))
    assert not history.store_merge(empty, path, ["valuation_date"], "run", ts(2020, 3, 1))


def test_replay_equals_day_by_day_merges(spark, tmp_path):
    rows = [(D(2020, 1, 1), ts(2020, 1, 2, 1), "A", 1), (D(2020, 1, 1), ts(2020, 1, 2, 9), "B", 2),
            (D(2020, 1, 2), ts(2020, 1, 3, 1), "A", 3), (D(2020, 1, 1), ts(2020, 1, 20, 1), "C", 4),
            (D(2020, 1, 2), ts(2020, 1, 3, 1), "A", 3)]
    typed = spark.createDataFrame(rows, SCHEMA)
    path = str(tmp_path / "replayed")
    for day in sorted({r[1].date() for r in rows}):
        batch = typed.where(F.to_date("hist_datetime") == F.lit(day))
        loaded = T(day.year, day.month, day.day, tzinfo=dt.timezone.utc) + dt.timedelta(days=1)
        history.store_merge(batch.withColumnRenamed("hist_datetime", "run"), path, ["valuation_date"], "run", loaded)
    stepped = spark.read.parquet(path)
    oneshot = history.replay_history(typed.withColumnRenamed("hist_datetime", "run"), ["valuation_date"], "run")
    assert sorted(map(_row_key, stepped.collect())) == sorted(map(_row_key, oneshot.collect()))


def _row_key(r):
    return str(r.valuation_date), r.source, r.value, r.hist_datetime


def test_stored_merge_by_source_in_date_partitions(spark, tmp_path):
    path = str(tmp_path / "by_source")
    old, new = (df.withColumnRenamed("hist_datetime", "run") for df in _uneven(spark))
    keys = ["valuation_date", "source"]
    history.store_rebuild(old, path, keys, "run", ts(2020, 1, 10), partition_keys=["valuation_date"])
    history.store_merge(new, path, keys, "run", ts(2020, 2, 1), partition_keys=["valuation_date"])
    history.store_merge(new, path, keys, "run", ts(2020, 2, 1), partition_keys=["valuation_date"])
    stored = history.read_history(spark, path, history.with_stamp(new.schema))
    assert sorted((str(r.valuation_date), r.source, r.value) for r in stored.collect()) == [
        ("2020-01-01", "gas", 2), ("2020-01-01", "power", 2), ("2020-01-02", "gas", 1), ("2020-01-02", "power", 2)]
    assert {d for d in os.listdir(path) if d.startswith("valuation_date=")} == {"valuation_date=2020-01-01",
                                                                              "valuation_date=2020-01-02"}


def test_sized_broadcast_respects_the_bound(spark):
    from desklake.operators.joins import sized_broadcast
    small = spark.range(10)
    big = spark.range(100)
    joined_small = spark.range(1000).join(sized_broadcast(small, max_rows=50), "id")
    joined_big = spark.range(1000).join(sized_broadcast(big, max_rows=50), "id")
    plan_small = joined_small._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan_small
    assert joined_big.count() == 100 and not big.is_cached


def test_stored_merge_equals_pure_merge_on_the_feed(spark, data_dir, tmp_path):
    pnl = spark.read.parquet(f"{data_dir}/sf0.01/pnl_portfolio.parquet").select(
        "run_datetime", "reval_date", "portfolio", "dtd_usd_and_adj")
    cut = F.lit(ts(2023, 2, 15)).cast("timestamp")
    old, new = pnl.where(F.col("run_datetime") < cut), pnl.where(F.col("run_datetime") >= cut)
    path = str(tmp_path / "pnl_history")
    history.store_rebuild(old, path, ["reval_date"], "run_datetime", ts(2023, 2, 15))
    for _ in range(2):
        history.store_merge(new, path, ["reval_date"], "run_datetime", ts(2023, 3, 31))
    stored = history.read_history(spark, path, history.with_stamp(new.schema))
    pure = history.merge_history(history.rebuild_history(old, ["reval_date"], "run_datetime", ts(2023, 2, 15)),
                                 new, ["reval_date"], "run_datetime", ts(2023, 3, 31))
    cols = ["run_datetime", "reval_date", "portfolio", "dtd_usd_and_adj", "hist_datetime"]
    assert stored.count() == pure.count()
    assert stored.select(cols).exceptAll(pure.select(cols)).count() == 0


def test_a_run_added_by_another_writer_is_seen(spark, tmp_path):
    import datetime as dt

    from desklake.operators.runs import latest_run
    path = str(tmp_path / "runs")
    for hour in (10, 18, 20):
        row = [(dt.date(2023, 1, 2), dt.datetime(2023, 1, 2, hour), hour)]
        spark.createDataFrame(row, "day date, run timestamp, v int").write.mode("append").parquet(path)
        assert [r.v for r in latest_run(spark.read.parquet(path), ["day"], "run").collect()] == [hour]
