"""Properties of the exposure outputs on the sf0.01 tables, checked against plain computations."""

import math

import pytest
from pyspark.sql import functions as F

from desklake.plans import desk_exposure, exposure


@pytest.fixture(scope="module")
def base(data_dir):
    return f"{data_dir}/sf0.01"


FEEDS = [exposure.exposure_paper, exposure.exposure_physical, desk_exposure.exposure_gas, desk_exposure.exposure_power]


def test_combined_is_the_union_of_its_feeds(spark, base):
    got = {r.source: r["count"] for r in desk_exposure.exposure_combined(spark, base).groupBy("source").count().collect()}
    assert list(got.values()).count(0) == 0 and sorted(got.values()) == sorted(feed(spark, base).count() for feed in FEEDS)


def test_limits_rules(spark, base):
    combined = desk_exposure.exposure_combined(spark, base)
    kept = combined.where((F.col("limits_group").isNull() | (F.col("limits_group") != "n/a"))
                          & F.col("liquid_window").isin("Yes", "Liquid Window"))
    lagged = {r.risk_factor_name: r["count"] for r in kept.where(F.col("risk_factor_name").isin("JCC", "JLC"))
              .groupBy("risk_factor_name").count().collect()}
    out = desk_exposure.exposure_for_limits(spark, base)
    assert out.where(F.col("limits_group") == "n/a").count() == 0
    assert out.where(~F.col("liquid_window").isin("Yes", "Liquid Window")).count() == 0
    legs = {r.risk_factor_name: r["count"] for r in out.where(F.col("risk_factor_name").endswith(" - BD"))
            .groupBy("risk_factor_name").count().collect()}
    # Two legs per lagged row, and none of the original rows.
    assert legs == {f"{k} - BD": 2 * v for k, v in lagged.items()}
    assert out.where(F.col("risk_factor_name").isin("JCC", "JLC")).count() == 0


def test_curve_combined_drops_unreported_curves(spark, base):
    parts = [exposure.curve_exposure_physical(spark, base), exposure.curve_exposure_paper(spark, base),
             desk_exposure.exposure_power_hedge(spark, base), desk_exposure.curve_exposure_gas(spark, base)]
    reported = sum(p.where(F.col("reporting_curve_name").isNotNull() & (F.col("reporting_curve_name") != "n/a")).count()
                   for p in parts)
    combined = desk_exposure.curve_exposure_combined(spark, base)
    assert combined.count() == reported
    paper = parts[1].where(F.col("conversion_rate").isNotNull()).select("curve_delta", "unconformed_curve_delta",
                                                                        "conversion_rate").collect()
    assert all(r.curve_delta is None or math.isclose(r.curve_delta, r.unconformed_curve_delta * r.conversion_rate)
               for r in paper)


def test_summary_matches_pandas(spark, base):
    conformed = exposure.exposure_conformed_of(spark, base).select(
        *exposure.SUMMARY_KEYS, "mr_delta_uom", "mr_delta_mwh", "mr_delta_mmbtu", "mr_delta_therms").toPandas()
    c = conformed
    c = c[c.mr_delta_uom.notna() & ~c.mr_delta_uom.isin(exposure.SUMMARY_EXCLUDED_UNITS)]
    c = c[c.risk_factor_name.notna() & ~c.risk_factor_name.isin(exposure.SUMMARY_EXCLUDED_FACTORS)]
    bench, factors = exposure.SUMMARY_BENCH_EXCLUSIONS
    c = c[~((c.bench.isna() | (c.bench == bench)) & c.risk_factor_name.isin(factors))]
    want = c.groupby(exposure.SUMMARY_KEYS, dropna=False)[["mr_delta_mwh", "mr_delta_mmbtu", "mr_delta_therms"]] \
        .sum(min_count=1).reset_index()
    got = exposure.exposure_summary(spark, base).toPandas()
    assert len(got) == len(want)
    assert math.isclose(got.mr_delta_mwh.sum(), want.mr_delta_mwh.sum(), rel_tol=1e-9, abs_tol=1e-6)
    assert math.isclose(got.mr_delta_therms.sum(), want.mr_delta_therms.sum(), rel_tol=1e-9, abs_tol=1e-6)
    dates = list(got.valuation_date)
    assert dates == sorted(dates, reverse=True)


def test_monthly_spread_conserves_grid_totals(spark, base):
    from desklake.plans import risk
    keys = risk.GRID_KEYS
    totals = risk.grid_point_totals(spark, base).where(
        F.col("grid_point_start_date") <= F.col("grid_point_end_date"))
    monthly = risk.exposure_monthly(spark, base).groupBy(*keys).agg(F.sum("mr_delta").alias("spread"),
                                                                   F.count("*").alias("months"))
    joined = totals.join(monthly, [totals[k].eqNullSafe(monthly[k]) for k in keys], "left").collect()
    assert len(joined) == totals.count()
    for r in joined:
        if r.mr_delta is None:
            assert r.spread is None
        else:
            assert abs(r.spread - r.mr_delta) <= 1e-6 * r.months


def test_physical_curve_layout_marks_unmapped_curves(spark, base):
    curves = spark.read.parquet(f"{base}/curve_map.parquet").where(F.col("instrument_type").isNull())
    mapped = {r.source_curve_name for r in curves.select("source_curve_name").collect()}
    out = exposure.curve_exposure_physical(spark, base).select("source_curve_name", "reporting_curve_name").collect()
    assert out and all(r.reporting_curve_name is not None for r in out)
    for r in out:
        if r.source_curve_name not in mapped:
            assert r.reporting_curve_name == exposure.UNMAPPED_CURVE
