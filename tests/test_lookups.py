"""Dated and undated lookups: bounds, open ends, gaps, overlaps, case, statuses."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from desklake.operators import lookups

D = dt.date
REF = "portfolio string, bench string, start_date date, end_date date, last_updated_timestamp timestamp"
STAMP = dt.datetime(2020, 1, 1, tzinfo=dt.timezone.utc)


@pytest.fixture()
def ref(spark):
    return spark.createDataFrame([
        ("P1", "B1", D(2020, 1, 1), D(2020, 1, 31), STAMP),   # closed range
        ("P1", "B2", D(2020, 2, 10), None, STAMP),              # open end, after a gap
        ("P1", "B3", D(2020, 3, 1), D(2020, 3, 5), None),       # overlaps B2, no stamp
        ("P2", "B4", None, D(2020, 1, 15), STAMP),              # open start
        ("p3", "B5", D(2020, 1, 1), None, STAMP),               # differs in case only
    ], REF)


@pytest.fixture()
def facts(spark):
    rows = [(1, "P1", D(2020, 1, 1)), (2, "P1", D(2020, 1, 31)), (3, "P1", D(2020, 2, 5)), (4, "P1", D(2020, 3, 2)),
            (5, "P2", D(2019, 6, 1)), (6, "P2", D(2020, 1, 16)), (7, "P3", D(2020, 5, 1)), (8, "P1", None)]
    return spark.createDataFrame(rows, "id int, portfolio string, d date")


def _by_id(df, col):
    out = {}
    for r in df.collect():
        out.setdefault(r.id, []).append(r[col])
    return {k: sorted(v, key=str) for k, v in out.items()}


def test_effective_lookup_bounds(facts, ref):
    got = _by_id(lookups.effective_lookup(facts, ref, "portfolio", "portfolio", "d", {"bench": "bench"}), "bench")
    assert got == {1: ["B1"], 2: ["B1"], 3: [None], 4: ["B2", "B3"], 5: ["B4"], 6: [None], 7: [None], 8: [None]}


def test_status_lookup_ignores_case_and_null_start(facts, ref):
    out = lookups.effective_lookup_status(facts, ref, "portfolio", "portfolio", "d", {"bench": "bench"},
                                          "portfolio_attributes")
    rows = {(r.id, r.bench): (r.data_status, r.data_status_description) for r in out.collect()}
    assert rows[(1, "B1")] == ("OK", None)
    assert rows[(4, "B3")] == ("ERROR", "Look up on bench on portfolio_attributes failed\n")
    assert rows[(5, None)][0] == "ERROR"
    assert (7, "B5") in rows


def test_allow_list_does_not_multiply(spark):
    allowed = spark.createDataFrame([("A", D(2020, 1, 1), None), ("A", D(2020, 1, 5), None), ("B", D(2020, 1, 1), D(2020, 1, 2))],
                                    "bench string, start_date date, end_date date")
    facts = spark.createDataFrame([("A", D(2020, 1, 6)), ("B", D(2020, 1, 3)), ("B", D(2020, 1, 2))], "bench string, d date")
    kept = lookups.allow_list(facts, allowed, "bench", "bench", "d")
    assert sorted((r.bench, str(r.d)) for r in kept.collect()) == [("A", "2020-01-06"), ("B", "2020-01-02")]


def test_override_lookup(spark):
    curves = spark.createDataFrame([("X", "OPTION", "opt"), ("X", None, "plain"), ("Y", "OPTION", ""), ("Y", None, "plainY")],
                                   "source_curve_name string, instrument_type string, reporting_curve_name string")
    facts = spark.createDataFrame([(1, "OPTION", "X", None), (2, "SWAP", "X", None), (3, "OPTION", "Y", "Y"),
                                   (4, "OPTION", "Z", None)],
                                  "id int, instrument_type string, risk_factor_name string, projection_index string")
    got = {r.id: r.reporting_curve_name for r in lookups.override_lookup(facts, curves).collect()}
    assert got == {1: "opt", 2: "plain", 3: "plainY", 4: "unmapped"}


def test_conversion_rate_and_missing_rates(spark):
    rates = spark.createDataFrame([("MWh", "MMBtu", 3.4), ("BBL", "MMBtu", 5.8)], "from_unit string, to_unit string, conversion double")
    facts = spark.createDataFrame([(1, "MMBtu"), (2, "MWh"), (3, "GAL"), (4, None)], "id int, uom string")
    out = lookups.conversion_rate(facts, rates, "uom", "MMBtu")
    assert {r.id: r.rate for r in out.collect()} == {1: 1.0, 2: 3.4, 3: None, 4: None}
    missing = lookups.missing_rates(out.withColumn("to_unit", F.lit("MMBtu")), "uom", "to_unit")
    assert sorted((r.from_unit or "") for r in missing.collect()) == ["", "GAL"]
    with pytest.raises(ValueError, match="GAL"):
        lookups.missing_rates(out.withColumn("to_unit", F.lit("MMBtu")), "uom", "to_unit", strict=True)


def test_parameter_lookup_default(spark):
    params = spark.createDataFrame([("HUB_MIRROR", "H", -1.0, D(2020, 1, 1), None), ("LAG_WEIGHT", "H", 0.5, None, None)],
                                   "parameter_type string, name string, value double, start_date date, end_date date")
    facts = spark.createDataFrame([(1, "H", D(2020, 2, 1)), (2, "H", D(2019, 2, 1)), (3, None, D(2020, 2, 1))],
                                  "id int, idx string, d date")
    got = {r.id: r.factor for r in lookups.parameter_lookup(facts, params, "HUB_MIRROR", "idx", "d").collect()}
    assert got == {1: -1.0, 2: 1.0, 3: 1.0}


def test_conformed_unit(spark):
    units = spark.createDataFrame([("LNG", "MMBTU", "MMBtu")], "business_unit string, from_unit string, conformed_unit string")
    facts = spark.createDataFrame([("LNG", "MMBTU"), ("LNG", "MWh"), ("GAS", "MMBTU")], "bu string, uom string")
    out = lookups.conformed_unit(facts, units, "bu", "uom")
    assert sorted((r.bu, r.conformed_uom) for r in out.collect()) == [("GAS", "MMBTU"), ("LNG", "MMBtu"), ("LNG", "MWh")]
