"""The declared feed publisher: latest run, renames, rounding, desk status, column order."""

import datetime as dt

from desklake.plans import pnl_feeds

T = dt.datetime
D = dt.date


def test_publish_explain_grid(spark):
    spec = pnl_feeds.PNL_EXPLAIN_GRID
    cols = pnl_feeds.typed_columns(spec)
    assert cols[:2] == ["run_datetime", "reval_date"]
    rows = [(T(2020, 1, 2, 1), D(2020, 1, 1), "PF_A", "TTF", "2020-03", D(2020, 3, 1), D(2020, 3, 31), 2.5, -2.5, 1.0),
            (T(2020, 1, 2, 9), D(2020, 1, 1), "pf_a", "TTF", "2020-03", D(2020, 3, 1), D(2020, 3, 31), 10.4, 0.5, 1.0),
            (T(2020, 1, 2, 9), D(2020, 1, 1), "PF_B", "TTF", "2020-03", D(2020, 3, 1), D(2020, 3, 31), 1.0, 1.0, 1.0)]
    schema = ("run_datetime timestamp, reval_date date, portfolio string, index_name string, grid_point_name string, "
              "grid_start date, grid_end date, delta_pnl double, gamma_pnl double, price_move double")
    typed = spark.createDataFrame(rows, schema)
    attrs = spark.createDataFrame([("PF_A", "Bench", "Team", "Strat", "T1", D(2019, 1, 1), None, T(2019, 1, 1))],
                                  "portfolio string, bench string, team string, strategy string, trader string, "
                                  "start_date date, end_date date, last_updated_timestamp timestamp")
    out = pnl_feeds.publish_feed(typed, spec, attrs)
    assert out.columns == spec.contract.names
    got = {r.portfolio: (r.delta_impact, r.gamma_impact, r.bench, r.data_status) for r in out.collect()}
    assert got == {"pf_a": (10, 1, "Bench", "OK"), "PF_B": (1, 1, None, "ERROR")}


def test_generated_grids():
    assert len([f for f in pnl_feeds.PNL_BY_INSTRUMENT.contract.fields if f.dtype == "double"]) == 24
    assert len([f for f in pnl_feeds.PHYSICAL_PNL.contract.fields if f.rounding]) == 60
