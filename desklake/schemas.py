"""Contracts of the feeds: typed layouts declared as data, shared by batch and streaming jobs."""

from __future__ import annotations

from desklake.operators.contracts import Contract, Field

_TS = "yyyy-MM-dd HH:mm:ss"

#: Greeks and value columns of the market-risk summary.
RISK_MEASURES = ["delta", "gamma", "vega", "theta", "mr_delta", "mr_gamma", "mr_vega", "mr_theta", "market_value"]

#: Typed market-risk summary: the raw extract's columns in their order, with types.
RISK_SUMMARY = Contract(tuple(
    [Field("run_datetime", "timestamp", pattern=_TS), Field("request_id", "int"),
     Field("analysis_date", "date")]
    + [Field(n) for n in ["request_type", "business_unit", "portfolio", "internal_bu", "currency_id",
                          "instrument_type", "toolset", "external_portfolio", "projection_index", "uom"]]
    + [Field("grid_point_id", "int"), Field("grid_point_name"), Field("grid_point_start_date", "date"),
       Field("grid_point_end_date", "date")]
    + [Field(n, "double", strip_commas=True) for n in ["delta", "gamma", "vega", "theta"]]
    + [Field("risk_factor_name"), Field("risk_factor_ccy"), Field("risk_factor_uom")]
    + [Field(n, "double", strip_commas=True) for n in ["mr_delta", "mr_gamma", "mr_vega", "mr_theta", "market_value"]]
    + [Field("bucket_name"), Field("bucket_id", "int"), Field("bucket_order", "int"),
       Field("bucket_start_date", "date"), Field("bucket_end_date", "date"), Field("extract_type"), Field("type"),
       Field("source_file"), Field("line_number", "long")]
))

#: The 18 P&L measures: three periods, portfolio currency or USD, base, adjustment or both.
PNL_PERIODS = ["dtd", "mtd", "ytd"]
PNL_MEASURES = [f"{p}_{kind}" for p in PNL_PERIODS
                for kind in ["pf_ccy", "adj_pf_ccy", "pf_ccy_and_adj", "usd", "adj_usd", "usd_and_adj"]]

#: Deal-changes CSV feed: the 17 columns of its contract, in order, with their types.
DEAL_CHANGES = Contract((
    Field("Run_Datetime", "timestamp", pattern=_TS), Field("Reval_Date", "date"),
    Field("Deal_Number", "long"), Field("Tran_Number", "long"), Field("Version", "int"), Field("Action"),
    Field("Portfolio"), Field("Internal_BU"), Field("External_BU"), Field("Trader"), Field("Trade_Date", "date"),
    Field("Instrument_Type"), Field("Buy_Sell"), Field("Notional", "double", strip_commas=True),
    Field("Price", "double", strip_commas=True), Field("Currency"), Field("Comment"),
))

#: Trade-listing CSV feed: day-first dates, 12-hour run times, month-name trade dates.
TRADE_LISTING = Contract((
    Field("Run_Datetime", "timestamp", pattern="dd/MM/yyyy hh:mm:ss a"),
    Field("Valuation_Date", "date", pattern="dd/MM/yyyy"), Field("Deal_Number", "long"), Field("Trader"),
    Field("Internal_Party"), Field("External_Party"), Field("Trade_Date", "date", pattern="dd-MMM-yyyy"),
    Field("Quantity", "long", strip_commas=True), Field("Price", "double", strip_commas=True), Field("Status"),
))

#: Forward-curve CSV feed: 13 published columns; ``Layer`` arrived in a later schema version.
FORWARD_CURVES = Contract((
    Field("Run_Datetime", "timestamp", pattern=_TS), Field("Valuation_Date", "date"), Field("Source_Index_Name"),
    Field("Risk_Factor_Name"), Field("Gridpoint_Date", "date"), Field("Gridpoint_Name"),
    Field("Price", "double", strip_commas=True), Field("Price_Unit"), Field("Base_Currency"), Field("Bucket_Month"),
    Field("Bucket_Quarter"), Field("Bucket_Season"), Field("Bucket_Year", "int"), Field("Layer", since=2),
))
