"""Desk extracts and published P&L feeds on hand-worked rows."""

import datetime as dt
import math

from desklake.plans import desk_exposure, pnl_feeds, published_feeds

D = dt.date
RUN = dt.datetime(2023, 1, 6, 2)


def test_desk_risk_is_typed(spark):
    texts = ["analysis_date", "trade_date", "grid_point_start_date", "grid_point_end_date", "grid_point_start_date_long",
             "grid_point_end_date_long", "bucket_start_date", "bucket_end_date"]
    row = {**{c: "05/01/2023" for c in texts}, **{c: "1.5" for c in desk_exposure.NUMBERS}, "run_datetime": "2023-01-06 02:00:00",
           "deal_tracking_num": "9000000000", "internal_bu": "A", "external_bu": None, "trade_date": "", "gamma": "N/A"}
    raw = spark.createDataFrame([tuple(row.values())], ", ".join(f"{c} string" for c in row))
    got = desk_exposure.type_desk_risk(raw, desk_exposure.GAS_DATES).first()
    assert (got.analysis_date, got.trade_date, got.deal_number) == (D(2023, 1, 5), None, 9_000_000_000)
    assert (got.delta, got.gamma, got.contract_month, got.internal_le, got.external_le) == (1.5, None, 202301, "A", None)


def test_price_change_times_delta_held_before(spark):
    rows = [(RUN, D(2023, 1, day), "B", "TTF", "2023-03", "MWh", "EUR", delta, price, D(2023, 3, 1), D(2023, 3, 31))
            for day, delta, price in [(3, 10.0, 50.0), (3, 5.0, 50.0), (4, 20.0, 52.0), (6, 20.0, 51.0)]]
    cargo = spark.createDataFrame(rows, "run_datetime timestamp, current_cob_date date, book string, curve_name string, "
                                        "pricing_maturity_period string, curve_delta_uom string, price_uom string, curve_delta double, "
                                        "price double, pricing_maturity_start date, pricing_maturity_end date")
    got = {r.reval_date.day: (r.delta_pnl, r.price_move) for r in published_feeds.price_impact(cargo).collect()}
    assert got == {3: (None, None), 4: (30.0, 2.0), 6: (-20.0, -1.0)}


def test_variance_is_what_no_cause_explains(spark):
    causes = list(pnl_feeds.IMPACTS.values())
    values = [10.0, None, -4.0] + [0.0] * (len(causes) - 3)
    df = spark.createDataFrame([(*values, 7.5)], ", ".join(f"{c} double" for c in [*causes, "dtd_total"]))
    got = published_feeds.with_variance(df).first()
    assert (got.explained_pnl, got.unexplained_pnl) == (6.0, 1.5)


def test_volatility_of_log_returns(spark):
    prices = [100.0, 110.0, 99.0, 0.0]
    rows = [(RUN, D(2023, 1, 2 + i), "TTF", D(2023, 3, 1), "2023-03", "Mar-2023", "EUR", p) for i, p in enumerate(prices)]
    curves = spark.createDataFrame(rows, "run_datetime timestamp, valuation_date date, source_index_name string, gridpoint_date date, "
                                         "gridpoint_name string, bucket_month string, base_currency string, price double")
    got = {r.valuation_date.day: r.volatility for r in published_feeds.price_volatility(curves).collect()}
    up, down = math.log(1.1), math.log(0.9)
    expected = abs(up - down) / math.sqrt(2) * math.sqrt(252) * 100
    assert got[2] is None and got[3] is None
    assert abs(got[4] - expected) < 1e-9 and abs(got[5] - expected) < 1e-9


def test_legs_sum_by_instrument_and_currency(spark):
    measures = [c for _, c in pnl_feeds.leg_measures(["dtd", "mtd", "ytd", "ltd"])]
    keys = "run_datetime timestamp, reval_date date, portfolio string, instrument_type string, currency_id string, base_currency string"
    one = lambda ccy, value: (RUN, D(2023, 1, 5), "P", "SWAP", ccy, "GBP", *[value] * len(measures))
    legs = spark.createDataFrame([one("EUR", 1.25), one("EUR", 2.0), one("EUR", None), one("USD", 4.0)],
                                 keys + "".join(f", {c} double" for c in measures))
    got = {r.currency_id: {r[c] for c in measures} for r in published_feeds.legs_by_instrument(legs).collect()}
    assert got == {"EUR": {3.25}, "USD": {4.0}}


def test_leg_measure_names_match_the_stored_columns():
    names = dict(pnl_feeds.leg_measures(list(pnl_feeds.LEG_PERIODS)))
    assert len(names) == 30
    assert names["prior_ltd_realised_pf_ccy"] == "yest_base_realized_value" and names["ltd_total_deal_ccy"] == "total_value"
