"""Calendar labels, liquid window, weekdays, month split and proration, rounding."""

import datetime as dt
import random

from pyspark.sql import functions as F

from desklake.functions import dates
from desklake.functions.numbers import parse_number, round_columns, round_to_long
from desklake.operators import months

D = dt.date


def _one(spark, expr, *values, schema="a date, b date"):
    return [r[0] for r in spark.createDataFrame(list(values), schema).select(expr).collect()]


def test_season_and_quarter_labels(spark):
    got = _one(spark, dates.season_label("a"), (D(2020, 3, 31), None), (D(2020, 4, 1), None), (D(2020, 10, 1), None), (None, None))
    assert got == ["2019 W", "2020 S", "2020 W", None]
    assert _one(spark, dates.quarter_label("a"), (D(2019, 8, 1), None), (None, None)) == ["2019 Q3", None]
    assert _one(spark, dates.month_label("a"), (D(2023, 9, 30), None)) == ["Sep-2023"]


def test_liquid_window_example(spark):
    got = _one(spark, dates.liquid_window("a", "b"), (D(2024, 2, 29), D(2021, 2, 10)), (D(2024, 3, 1), D(2021, 2, 10)),
               (None, D(2021, 2, 10)))
    assert got == ["Liquid Window", "Outside Liquid Window", "Outside Liquid Window"]


def test_weekdays_against_brute_force(spark):
    rnd = random.Random(7)
    pairs = [(D(2019, 1, 1) + dt.timedelta(days=rnd.randrange(0, 2000)), D(2019, 1, 1) + dt.timedelta(days=rnd.randrange(0, 2000)))
             for _ in range(3000)] + [(None, D(2020, 1, 1)), (D(2020, 1, 1), None)]
    got = _one(spark, dates.weekday_count("a", "b"), *pairs)

    def brute(a, b):
        if a is None or b is None:
            return None
        return sum(1 for i in range((b - a).days + 1) if (a + dt.timedelta(days=i)).weekday() < 5) if b >= a else 0
    assert got == [brute(a, b) for a, b in pairs]


def test_split_and_prorate_hand_case(spark):
    df = spark.createDataFrame([(1, D(2020, 1, 15), D(2020, 3, 10), 5600.0), (2, D(2020, 3, 10), D(2020, 1, 15), 1.0),
                                (3, None, D(2020, 1, 1), 1.0)], "id int, s date, e date, v double")
    split = months.split_by_month(df, "s", "e")
    assert sorted((r.id, r.days) for r in split.collect()) == [(1, 10), (1, 17), (1, 29)]
    pro = months.prorate_by_month(df, "s", "e", {"mv": "v"})
    assert sorted((str(r.bucket_start_date), str(r.bucket_end_date), r.mv) for r in pro.collect()) == [
        ("2020-01-01", "2020-01-31", 1700.0), ("2020-02-01", "2020-02-29", 2900.0), ("2020-03-01", "2020-03-31", 1000.0)]


def test_proration_conserves_totals(spark):
    rnd = random.Random(3)
    rows = []
    for i in range(300):
        s = D(2020, 1, 1) + dt.timedelta(days=rnd.randrange(0, 700))
        rows.append((i, s, s + dt.timedelta(days=rnd.randrange(0, 400)), rnd.uniform(-1e6, 1e6)))
    df = spark.createDataFrame(rows, "id int, s date, e date, v double")
    pro = months.prorate_by_month(df, "s", "e", {"mv": "v"}).groupBy("id").agg(F.sum("mv").alias("t"), F.count("*").alias("n"))
    totals = {r.id: (r.t, r.n) for r in pro.collect()}
    for i, _, _, v in rows:
        t, n = totals[i]
        assert abs(t - v) <= 1e-6 * n


def test_rounding(spark):
    df = spark.createDataFrame([(2.5, -2.5, "1,234.50"), (-0.2, None, "N/A")], "a double, b double, t string")
    out = round_columns(df, ["a", "b", "missing"]).collect()
    assert [(r.a, r.b) for r in out] == [(3.0, -3.0), (0.0, None)]
    assert [r[0] for r in df.select(round_to_long("a")).collect()] == [3, 0]
    assert [r[0] for r in df.select(parse_number("t")).collect()] == [1234.5, None]
