"""Exposure rules on hand-built rows: unit restatement, lagged legs, hub mirrors, limit filters,
strict missing rates, gas unit aliases and power hedge units."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from desklake.operators import limits, units
from desklake.plans import exposure, gas_power

D = dt.date
TS = dt.datetime(2022, 6, 1, tzinfo=dt.timezone.utc)
RATES = "from_unit string, to_unit string, conversion double, unit_type string, start_date date, end_date date, last_updated_timestamp timestamp"
PARAMS = "parameter_type string, name string, value double, start_date date, end_date date"


@pytest.fixture()
def rates(spark):
    return spark.createDataFrame([
        ("MWh", "MMBtu", 3.4, "Energy", D(2021, 1, 1), None, TS), ("MWh", "Therms", 34.0, "Energy", D(2021, 1, 1), None, TS),
        ("MMBtu", "MWh", 0.3, "Energy", D(2021, 1, 1), None, TS), ("MMBtu", "Therms", 10.0, "Energy", D(2021, 1, 1), None, TS),
        ("MMBtu", "Therms", 10.0, "Energy", D(2021, 1, 1), None, TS),   # repeated row must not multiply facts
        ("Tonnes", "BBL", 7.0, "Mass", D(2021, 1, 1), None, TS), ("Tonnes", "MWh", 8.0, "Mass", D(2021, 1, 1), None, TS),
        ("BBL", "Therms", 58.0, "Energy", D(2020, 1, 1), D(2021, 12, 31), TS),   # expired
    ], RATES)


def test_multi_unit_delta_rules(spark, rates):
    facts = spark.createDataFrame([(1, "MWh", "TTF", 10.4), (2, "Tonnes", "API2", 2.0), (3, "BBL", "BRENT", 1.0),
                                   (4, "MMBtu", "HH", 1.0)], "id int, uom string, rf string, d double")
    facts = facts.withColumn("dt", F.lit(D(2023, 1, 2)))
    r = {x.id: x for x in units.multi_unit_delta(facts, rates, "d", "uom", "rf", "dt").collect()}
    assert (r[1].mr_delta_mwh, r[1].mr_delta_mmbtu, r[1].mr_delta_therms, r[1].mr_delta_bbl) == (10.0, 35.0, 354.0, 0.0)
    assert (r[2].mr_delta_mwh, r[2].mr_delta_bbl) == (0.0, 14.0)            # coal energy forced to 0
    assert (r[3].mr_delta_therms, r[3].mr_delta_bbl) == (None, 1.0)         # expired rate: NULL; BBL itself
    assert r[4].mr_delta_therms == 10.0 and len(r) == 4
    raw = {x.id: x for x in units.multi_unit_delta(facts, rates, "d", "uom", "rf", "dt", rounded=False,
                                                   known_pair_zero=True).collect()}
    assert raw[3].mr_delta_therms == 0.0 and raw[1].mr_delta_mmbtu == pytest.approx(35.36)


def _limits_rows(spark):
    cols = ["projection_index", "risk_factor_name", "valuation_date", "bucket_start_date", "bucket_end_date",
            "mr_delta", "limits_group", "liquid_window"]
    rows = [("BRENT", "JCC", D(2023, 3, 15), D(2023, 7, 1), D(2023, 7, 31), 100.0, "Oil", "Yes"),
            ("JLC", "JLC", D(2023, 3, 15), D(2023, 9, 1), D(2023, 9, 30), 100.0, "Oil", "Yes"),
            ("HH", "HH", D(2023, 3, 15), D(2023, 5, 1), D(2023, 5, 31), 50.0, None, "Liquid Window"),
            ("TTF", "TTF", D(2023, 3, 15), D(2023, 5, 1), D(2023, 5, 31), 50.0, "n/a", "Yes"),
            ("NBP", "NBP", D(2023, 3, 15), D(2023, 5, 1), D(2023, 5, 31), 50.0, "Gas", "Outside Liquid Window")]
    return spark.createDataFrame(rows, ", ".join(f"{c} {'date' if 'date' in c else 'double' if c == 'mr_delta' else 'string'}"
                                                 for c in cols))


def test_lagged_legs(spark):
    params = spark.createDataFrame([("LAG_WEIGHT", "M1", 0.5, None, None), ("LAG_WEIGHT", "M2", 0.5, None, None),
                                    ("LAG_WEIGHT", "M4", 0.25, None, None)], PARAMS)
    out = limits.lagged_index_split(_limits_rows(spark), params, ["mr_delta"]).collect()
    legs = sorted((r.risk_factor_name, str(r.bucket_start_date), str(r.bucket_end_date), r.mr_delta, r.projection_index)
                  for r in out if r.risk_factor_name.endswith(" - BD"))
    # JCC July bucket moved back by 1 and 2 months, on whatever index; JLC September bucket by 4 (weight 0.25)
    # and 5 (no parameter: 1).
    assert legs == [("JCC - BD", "2023-05-01", "2023-05-31", 50.0, "BRENT"), ("JCC - BD", "2023-06-01", "2023-06-30", 50.0, "BRENT"),
                    ("JLC - BD", "2023-04-01", "2023-04-30", 100.0, "JLC"), ("JLC - BD", "2023-05-01", "2023-05-31", 25.0, "JLC")]
    assert len(out) == 3 + 4


def test_lagged_leg_in_current_month_is_prorated(spark):
    params = spark.createDataFrame([("LAG_WEIGHT", "M1", 1.0, None, None)], PARAMS)
    df = spark.createDataFrame([("JCC", "JCC", D(2023, 4, 14), D(2023, 5, 1), D(2023, 7, 31), 200.0)],
                               "projection_index string, risk_factor_name string, valuation_date date, "
                               "bucket_start_date date, bucket_end_date date, mr_delta double")
    legs = limits.lagged_index_split(df, params, ["mr_delta"], legs=[("JCC", "M1", 1)]).collect()
    # The bucket of three months moves to April to June; April 2023 has 20 weekdays, 10 after Friday the 14th.
    assert legs[0].mr_delta == pytest.approx(200.0 * 10 / 20)


def test_for_limits_filters_and_mirrors(spark):
    params = spark.createDataFrame([("HUB_MIRROR", "HH", -1.0, D(2022, 1, 1), None)], PARAMS)
    rows = _limits_rows(spark)
    for c in exposure.LIMIT_DELTAS[1:]:
        rows = rows.withColumn(c, F.lit(1.0))
    out = exposure.for_limits(rows.withColumns({n: F.lit(None).cast(t) for n, t in exposure.LIMITS_LAYOUT
                                                if n not in rows.columns}), params).collect()
    names = sorted((r.projection_index, r.risk_factor_name, r.mr_delta) for r in out)
    assert ("HH", "HUB_MIRROR", -50.0) in names and ("HH", "HH", 50.0) in names
    assert not any(r.projection_index in ("TTF", "NBP") for r in out)


def test_strict_missing_rate_fails(spark):
    rates = spark.createDataFrame([("Tonnes", "BBL", 7.0, "Mass", D(2021, 1, 1), None, TS),
                                   ("Ghost", "X", 1.0, "Energy", D(2021, 1, 1), None, TS)], RATES)
    curves = spark.createDataFrame([], "source_curve_name string, instrument_type string, curve_name string, "
                                       "reporting_curve_name string, limits_group string")
    monthly = spark.createDataFrame([("LNG_A", "Ghost", "RF", "PF", D(2023, 1, 2), D(2023, 1, 1), D(2023, 1, 31), 1.0, 0.0, 0.0,
                                      "USD", "SWAP")],
                                    "business_unit string, uom string, risk_factor_name string, portfolio string, "
                                    "analysis_date date, bucket_start_date date, bucket_end_date date, mr_delta double, "
                                    "mr_gamma double, mr_vega double, currency_id string, instrument_type string")
    monthly = monthly.withColumns({"mr_delta_uom": F.col("uom"), "projection_index": F.lit(None).cast("string")})
    with pytest.raises(Exception, match="no conversion rate for unit pair: Ghost"):
        exposure.curve_paper(monthly, curves, rates).collect()
    assert exposure.curve_paper(monthly, curves, rates, strict=False).count() == 1


def test_unit_aliases_and_hedge_units(spark, rates):
    df = spark.createDataFrame([("MWH",), ("mmbtu",), ("DAYS MRA",)], "uom string")
    got = [r.std for r in gas_power.resolve_unit(df, rates, "uom", "std").collect()]
    assert sorted(got) == ["DAYS MRA", "MMBtu", "MWh"]
    hedges = spark.createDataFrame([
        (dt.datetime(2023, 1, 3, tzinfo=dt.timezone.utc), D(2023, 1, 2), 1, "PFWD", "B_PHYS", None, "C1", 10.0, 5.0,
         D(2023, 2, 1), D(2023, 2, 28), "EUR", None),
        (dt.datetime(2023, 1, 3, tzinfo=dt.timezone.utc), D(2023, 1, 2), 2, "FXGBP", "B_FIN", None, "C1", 10.0, 5.0,
         D(2023, 2, 1), D(2023, 2, 28), "GBP", None),
        (dt.datetime(2023, 1, 3, tzinfo=dt.timezone.utc), D(2023, 1, 2), 3, None, "B", None, "C1", 10.0, 5.0,
         D(2022, 12, 1), D(2022, 12, 31), "GBP", None),
        (dt.datetime(2023, 1, 3, tzinfo=dt.timezone.utc), D(2023, 1, 2), 4, "PFWD", "B", None, "C1", None, 5.0,
         D(2023, 2, 1), D(2023, 2, 28), "GBP", None),
    ], "run_datetime timestamp, cob_date date, trade_id int, trade_type string, book string, counterparty string, "
       "curve string, price double, hedge_quantity double, maturity_start date, maturity_end date, currency string, "
       "trade_date date")
    curves = spark.createDataFrame([("C1", None, "Curve 1", "RPT C1", "Power")],
                                   "source_curve_name string, instrument_type string, curve_name string, "
                                   "reporting_curve_name string, limits_group string")
    out = {r.trade_id: (r.curve_delta_uom, r.physical_financial, r.trade_status)
           for r in gas_power.power_hedge_curve(hedges, curves).collect()}
    assert out == {"1": ("MWh", "Physical", "Active"), "2": ("GBP", "Financial", "Active"), "3": ("Unknown", "Financial", "")}
