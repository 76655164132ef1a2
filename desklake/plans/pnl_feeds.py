"""Published P&L and risk feeds, each declared as data over one publisher.

Every feed runs the same chain: latest run per valuation date, an optional dated desk lookup with
row status, then one projection that renames source columns, rounds flagged measures and fixes
the column order. Regular measure grids are generated from their axes rather than listed.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from desklake.operators import lookups, runs
from desklake.operators.contracts import Contract, Field, apply_contract


@dataclass(frozen=True)
class FeedSpec:
    """A published feed: its typed date column, published contract and optional desk lookup."""
    name: str
    date_col: str
    contract: Contract
    run_col: str = "run_datetime"
    desk_key: str | None = None      # typed column looked up in portfolio_attributes (case-insensitive, dated)


DESK_FIELDS = (Field("bench"), Field("team"), Field("strategy"), Field("trader"), Field("data_status"),
               Field("data_status_description"))


def publish_feed(typed: DataFrame, spec: FeedSpec, attributes: DataFrame | None = None) -> DataFrame:
    """Latest run per date, desk attributes with status when the feed has a desk key, then the
    feed's contract in one projection."""
    x = runs.latest_run(typed, [spec.date_col], spec.run_col)
    if spec.desk_key is not None:
        if attributes is None:
            raise ValueError(f"{spec.name} needs the portfolio attributes table")
        x = lookups.effective_lookup_status(x, attributes, spec.desk_key, "portfolio", spec.date_col,
                                            {"bench": "bench", "team": "team", "strategy": "strategy", "trader": "trader"},
                                            "portfolio_attributes").drop("portfolio_attributes_refdata_datetime")
    return apply_contract(x, spec.contract)


def _renamed(pairs: list[tuple[str, str]], dtype: str = "double", rounding: bool = False) -> tuple[Field, ...]:
    return tuple(Field(out, dtype, source=src, rounding=rounding) for out, src in pairs)


def _ids(date_source: str, extra: list[tuple[str, str]]) -> tuple[Field, ...]:
    return (Field("run_datetime", "timestamp"), Field("valuation_date", "date", source=date_source)) + \
        tuple(Field(out, source=src) for out, src in extra)


#: Deal-leg measures: published kind -> its word in the stored columns, currency -> prefix, period -> prefix.
LEG_KINDS = {"realised": "realized", "unrealised": "unrealized", "total": "total"}
LEG_CURRENCIES = {"deal_ccy": "", "pf_ccy": "base_"}
LEG_PERIODS = {"ltd": "", "prior_ltd": "yest_", "dtd": "dtd_", "mtd": "mtd_", "ytd": "ytd_"}


def leg_measures(periods: list[str]) -> list[tuple[str, str]]:
    """Published name and stored column of every deal-leg measure of ``periods``."""
    return [(f"{period}_{kind}_{ccy}", f"{LEG_PERIODS[period]}{prefix}{word}_value")
            for period in periods for kind, word in LEG_KINDS.items() for ccy, prefix in LEG_CURRENCIES.items()]


_LEG_IDS = [("deal_number", "deal_num"), ("deal_leg", "param_seq_num"), ("portfolio", "portfolio"),
            ("deal_ccy", "currency_id"), ("portfolio_ccy", "base_currency")]

#: Deal-leg P&L detail: life-to-date, prior life-to-date and day values, realised and unrealised.
PNL_DETAIL = FeedSpec("pnl_detail", "reval_date", Contract(
    _ids("reval_date", [*_LEG_IDS, ("instrument_type", "instrument_type"), ("toolset", "toolset"), ("deal_status", "tran_status"),
                        ("reference", "reference")])
    + (Field("start_date", "date"), Field("end_date", "date"), Field("price", "double"), Field("volume", "double"))
    + _renamed(leg_measures(["ltd", "prior_ltd", "dtd"]))))

#: Month-to-date deal-leg P&L; the reference text may hold line breaks.
PNL_DETAIL_MTD = FeedSpec("pnl_detail_mtd", "reval_date", Contract(
    _ids("reval_date", [*_LEG_IDS, ("reference", "reference")]) + _renamed(leg_measures(["mtd"]))))

#: Year-to-date deal-leg P&L, published under the life-to-date names the source uses.
PNL_DETAIL_YTD = FeedSpec("pnl_detail_ytd", "reval_date", Contract(
    _ids("reval_date", _LEG_IDS) + _renamed([(name.replace("ytd", "ltd"), column) for name, column in leg_measures(["ytd"])])))

#: P&L by portfolio and instrument: four periods x total, realised, unrealised x deal or portfolio currency.
PNL_BY_INSTRUMENT = FeedSpec("pnl_by_instrument", "reval_date", Contract(
    _ids("reval_date", [("portfolio", "portfolio"), ("instrument_type", "instrument_type"), ("deal_ccy", "currency_id"),
                        ("portfolio_ccy", "base_currency")])
    + _renamed(leg_measures(["dtd", "mtd", "ytd", "ltd"]))))

#: Manual adjustments in portfolio and adjustment currency.
PNL_ADJUSTMENTS = FeedSpec("pnl_adjustments", "reval_date", Contract(
    _ids("reval_date", [("portfolio", "portfolio"), ("adjustment", "adj_desc"), ("portfolio_ccy", "pfolio_ccy"),
                        ("adjustment_ccy", "adj_ccy")])
    + (Field("deal_number", "long", source="deal_number"), Field("effective_date", "date"), Field("end_date", "date"))
    + _renamed([(f"{p}_adj_value_{c}", f"{p}_adj_value_{c}") for p in ["daily", "monthly", "yearly"]
                for c in ["pfolio_ccy", "adj_ccy"]])))

#: Delta and gamma P&L impact per curve grid point, with desk attributes and status. Price changes stay unrounded.
PNL_EXPLAIN_GRID = FeedSpec("pnl_explain_grid", "reval_date", Contract(
    _ids("reval_date", [("portfolio", "portfolio"), ("curve", "index_name"), ("grid_point", "grid_point_name")])
    + (Field("grid_start_date", "date", source="grid_start"), Field("grid_end_date", "date", source="grid_end"))
    + _renamed([("delta_impact", "delta_pnl"), ("gamma_impact", "gamma_pnl")], rounding=True)
    + (Field("price_change", "double", source="price_move"),) + DESK_FIELDS), desk_key="portfolio")

#: Causes of the day's P&L: published name -> stored column.
IMPACTS = {"delta_pnl": "impact_of_delta", "gamma_pnl": "impact_of_gamma", "vega_pnl": "impact_of_vega", "theta_pnl": "theta",
           "physical_resets_pnl": "impact_of_resets_phys", "cash_resets_pnl": "impact_of_resets_cash",
           "new_deal_pnl": "new_trade_pnl", "amendments_pnl": "impact_of_amendments",
           "cancellations_pnl": "impact_of_cancellations", "volume_change_pnl": "impact_of_volume_change",
           "fx_pnl": "impact_of_spot_fx", "rho_pnl": "impact_of_rho"}

#: P&L attribution per portfolio and instrument; the variance stays unrounded.
PNL_EXPLAIN_INSTRUMENT = FeedSpec("pnl_explain_instrument", "reval_date", Contract(
    _ids("reval_date", [("portfolio", "portfolio"), ("instrument_type", "instrument_type"), ("currency", "currency")])
    + _renamed([*IMPACTS.items(), ("explained_pnl", "explained_pnl"), ("actual_pnl", "dtd_total")], rounding=True)
    + (Field("variance", "double", source="unexplained_pnl"),) + DESK_FIELDS), desk_key="portfolio")

_GREEK_FIELDS = [("delta", "delta"), ("gamma", "gamma"), ("vega", "vega"), ("theta", "theta")]

#: Greeks per deal and grid point, dated by the analysis date.
RISK_DETAIL = FeedSpec("risk_detail", "analysis_date", Contract(
    _ids("analysis_date", [("deal_number", "deal_number"), ("portfolio", "portfolio"), ("risk_factor", "risk_factor_name"),
                           ("grid_point", "grid_point_name")])
    + (Field("grid_start_date", "date", source="grid_point_start_date"),
       Field("grid_end_date", "date", source="grid_point_end_date"))
    + _renamed(_GREEK_FIELDS)))

#: Emissions Greeks; the extract names no deals.
RISK_DETAIL_EMISSIONS = FeedSpec("risk_detail_emissions", "analysis_date", Contract(
    _ids("analysis_date", [("portfolio", "portfolio"), ("risk_factor", "risk_factor_name"), ("grid_point", "grid_point_name")])
    + _renamed(_GREEK_FIELDS)))

#: Volatility per grid date and pillar; the source's layer column is not published.
VOLATILITIES = FeedSpec("volatilities", "valuation_date", Contract(
    (Field("run_datetime", "timestamp"), Field("valuation_date", "date"), Field("index_name"), Field("gridpoint_date", "date"),
     Field("gridpoint_name"), Field("pillar"), Field("volatility", "double"), Field("unit"), Field("currency"))))

_CARGO_MEASURES = [f"{kind}_{p}_{c}" for kind in ["physical", "financial", "total"] for p in ["dtd", "mtd", "ytd", "ltd", "prior"]
                   for c in ["usd", "pf_ccy", "cargo_ccy", "book_ccy"]]

#: Physical cargo P&L by cargo and book: sixty rounded measures, desk attributes by book.
PHYSICAL_PNL = FeedSpec("physical_pnl", "cob_date", Contract(
    _ids("cob_date", [("cargo_reference", "cargo_reference"), ("book", "book"), ("strategy_name", "strategy_name")])
    + _renamed([(m, m) for m in _CARGO_MEASURES], rounding=True) + DESK_FIELDS), desk_key="book")

FEEDS = {s.name: s for s in [PNL_DETAIL, PNL_DETAIL_MTD, PNL_DETAIL_YTD, PNL_BY_INSTRUMENT, PNL_ADJUSTMENTS,
                             PNL_EXPLAIN_GRID, PNL_EXPLAIN_INSTRUMENT, RISK_DETAIL, RISK_DETAIL_EMISSIONS,
                             VOLATILITIES, PHYSICAL_PNL]}


def typed_columns(spec: FeedSpec) -> list[str]:
    """Typed input columns the feed's contract reads (its sources, or its names when not renamed)."""
    cols = [spec.run_col, spec.date_col]
    for f in spec.contract.fields:
        src = f.source or f.name
        if f.name in ("bench", "team", "strategy", "trader", "data_status", "data_status_description") and spec.desk_key:
            continue
        if src not in cols:
            cols.append(src)
    if spec.desk_key and spec.desk_key not in cols:
        cols.append(spec.desk_key)
    return cols


def measure_columns(spec: FeedSpec) -> list[str]:
    return [f.source or f.name for f in spec.contract.fields if f.dtype == "double"]
