"""Gas and power risk feeds: conformed to the limits layout and mapped to the curve layout.

The jobs take the feeds' typed layouts as DataFrames:

* gas risk: ``run_datetime, analysis_date, deal_number, portfolio, trader, internal_bu, external_bu,
  internal_le, external_le, broker, instrument_type, toolset, projection_index, uom, risk_factor_name,
  risk_factor_uom, grid_point_name, grid_point_start_date_long, grid_point_end_date_long, delta, gamma,
  vega, theta, mr_delta, mr_gamma, mr_vega, mr_theta, trade_date`` and optionally ``contract_month``
  (integer ``yyyyMM``);
* power risk: the same columns (its unit is always MWh);
* power hedges: ``run_datetime, cob_date, trade_id, trade_type, book, counterparty, curve, price,
  hedge_quantity, maturity_start, maturity_end, currency, trade_date``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from desklake.functions import classify, dates, quality, text
from desklake.operators import filters, lookups, runs, units
from desklake.plans.exposure import (CURVE_LAYOUT, DESK, LIMITS_DETAIL, REPORT_AS_OF, _active_float, _book_columns,
                                     _layout)

#: Gas units converted at rate 1 whatever the conversion table says.
GAS_RATE_ONE_UNITS = ["DAYS MRA", "MWH", "EUR", "GBP"]


def unit_aliases(rates: DataFrame) -> DataFrame:
    """Alias table derived from the conversion table: every unit name it knows, keyed by its upper
    case, so source spellings such as ``MWH`` or ``MMBTU`` resolve to the standard name."""
    names = rates.select(F.col("from_unit").alias("unit")).union(rates.select(F.col("to_unit").alias("unit")))
    return names.where(F.col("unit").isNotNull()).distinct().select(F.upper("unit").alias("alias"), "unit")


def resolve_unit(df: DataFrame, rates: DataFrame, unit_col: str, out: str) -> DataFrame:
    """Standard unit name for a source spelling (case-insensitive); unknown spellings stay."""
    x = lookups.equi_lookup(df.withColumn("__alias_key", F.upper(unit_col)), unit_aliases(rates), "__alias_key", "alias",
                            {"__std_unit": "unit"})
    return x.withColumn(out, F.coalesce("__std_unit", unit_col)).drop("__std_unit", "__alias_key")


def _latest(df: DataFrame, date_col: str) -> DataFrame:
    return runs.latest_run(df, [date_col], "run_datetime").withColumnRenamed(date_col, "valuation_date")


def _parties(x: DataFrame, parties: DataFrame, roles: dict[str, str]) -> DataFrame:
    """One dated party lookup per role: output name -> fact column holding the short name."""
    for out, key in roles.items():
        x = lookups.effective_lookup(x, parties, key, "short_name", "valuation_date",
                                     {out: "long_name", f"__ts_{out}": "last_updated_timestamp"})
    return x


def gas_limits(gas: DataFrame, rates: DataFrame, curves: DataFrame, parties: DataFrame, attributes: DataFrame,
               as_of: dt.date = REPORT_AS_OF, business_unit: str = "LNG") -> DataFrame:
    """Gas risk in the limits layout (detail form) with dated lookups, unit rules and row status.
    Rows whose unit has no rate are kept and flagged, never dropped."""
    x = _latest(gas, "analysis_date").withColumnRenamed("trader", "deal_trader")
    x = resolve_unit(x, rates, "uom", "mr_delta_uom")
    x = x.withColumns({
        "bucket_start_date": F.col("grid_point_start_date_long"), "bucket_end_date": F.col("grid_point_end_date_long"),
        "grid_point_start_date": F.col("grid_point_start_date_long"), "grid_point_end_date": F.col("grid_point_end_date_long"),
        "grid_point_month": dates.month_start("grid_point_start_date_long"),
        "bucket_month": dates.month_label("grid_point_end_date_long"),
        "bucket_quarter": dates.quarter_label("grid_point_end_date_long"),
        "bucket_season": dates.season_label("grid_point_end_date_long"),
        "bucket_year": dates.year_label("grid_point_end_date_long"),
        "trade_status": dates.active_status("grid_point_end_date_long", as_of),
        "liquid_window": dates.liquid_window("grid_point_start_date_long", "valuation_date"),
    })
    x = lookups.conformed_unit(x, units.conformed_units(rates, business_unit), "portfolio", "mr_delta_uom",
                               out="mr_delta_conformed_uom", business_unit=business_unit)
    x = lookups.conversion_rate(x, units.distinct_rates(rates), "mr_delta_uom", F.col("mr_delta_conformed_uom"),
                                out="__rate")
    unchanged = F.upper("uom").isin(GAS_RATE_ONE_UNITS)
    x = x.withColumns({"conversion_rate": F.when(unchanged, F.lit(1.0)).otherwise(F.col("__rate")),
                       "mr_delta_conformed_uom": F.when(unchanged, F.col("mr_delta_uom")).otherwise(F.col("mr_delta_conformed_uom"))})
    x = x.withColumn("mr_delta_conformed", F.round(F.col("mr_delta") * F.col("conversion_rate"), 0))
    x = units.multi_unit_delta(x, rates, "mr_delta", "mr_delta_uom", "risk_factor_name", "valuation_date",
                               rounded=False, known_pair_zero=True)
    # The gas extract writes the currency itself as the unit.
    x = x.withColumns({f"mr_delta_{c.lower()}": F.when(F.upper("uom") == c, F.col("mr_delta")).otherwise(0.0) for c in ["EUR", "GBP"]})
    x = lookups.effective_lookup(x, curves, "risk_factor_name", "source_curve_name", "valuation_date",
                                 {"curve_name": "curve_name", "limits_group": "limits_group",
                                  "__ts_curve": "last_updated_timestamp"}, ref_filter=F.col("instrument_type").isNull())
    x = _parties(x, parties, {"legal_entity_name": "internal_bu", "counterparty": "external_bu"})
    x = lookups.effective_lookup(x, attributes, "portfolio", "portfolio", "valuation_date",
                                 {**DESK, "__ts_desk": "last_updated_timestamp"})
    checks = [("bench", "portfolio_attributes"), ("team", "portfolio_attributes"), ("desk_strategy", "portfolio_attributes"),
              ("trader", "portfolio_attributes"), ("counterparty", "counterparties"),
              ("legal_entity_name", "counterparties"), ("curve_name", "curve_map"), ("limits_group", "curve_map"),
              ("conversion_rate", "unit_conversions")]
    x = x.withColumn("data_status_description", quality.lookup_errors(checks))
    x = x.withColumns({
        "data_status": quality.row_status("data_status_description"),
        "refdata_datetime": quality.freshness(["__ts_curve", "__ts_legal_entity_name", "__ts_counterparty", "__ts_desk"]),
        "mr_gamma": F.round("mr_gamma", 0), "mr_vega": F.round("mr_vega", 0), "mr_theta": F.round("mr_theta", 0),
        "source": F.lit("gas"), "deal_number": F.col("deal_number").cast("string"), "expo_type": F.col("toolset"),
    })
    return _layout(x, LIMITS_DETAIL)


def power_limits(power: DataFrame, rates: DataFrame, curves: DataFrame, parties: DataFrame, attributes: DataFrame,
                 as_of: dt.date = REPORT_AS_OF) -> DataFrame:
    """Power risk in the limits layout: always MWh at rate 1, the single MWh-to-Therms and
    MWh-to-MMBtu factors, four dated lookups and row status."""
    x = _latest(power, "analysis_date").withColumnRenamed("trader", "deal_trader")
    x = lookups.apply_scalar_rates(x, rates, [("MWh", "Therms"), ("MWh", "MMBtu")])
    x = x.withColumns({
        "mr_delta_uom": F.lit("MWh"), "mr_delta_conformed_uom": F.lit("MWh"), "conversion_rate": F.lit(1.0),
        "mr_delta_conformed": F.col("mr_delta"), "mr_delta_mwh": F.col("mr_delta"),
        "mr_delta_therms": F.col("mr_delta") * F.col("rate_MWh_Therms"),
        "mr_delta_mmbtu": F.col("mr_delta") * F.col("rate_MWh_MMBtu"),
        "mr_delta_bbl": F.lit(0.0), "mr_delta_eur": F.lit(0.0), "mr_delta_gbp": F.lit(0.0),
        "bucket_start_date": F.col("grid_point_start_date_long"), "bucket_end_date": F.col("grid_point_end_date_long"),
        "grid_point_start_date": F.col("grid_point_start_date_long"), "grid_point_end_date": F.col("grid_point_end_date_long"),
        "grid_point_month": dates.month_start("grid_point_start_date_long"),
        "bucket_month": dates.month_label("grid_point_end_date_long"),
        "bucket_quarter": dates.quarter_label("grid_point_end_date_long"),
        "bucket_season": dates.season_label("grid_point_end_date_long"),
        "bucket_year": dates.year_label("grid_point_end_date_long"),
        "trade_status": dates.active_status("grid_point_end_date_long", as_of),
        "liquid_window": dates.liquid_window("grid_point_start_date_long", "valuation_date"),
    })
    x = lookups.effective_lookup(x, curves, "risk_factor_name", "source_curve_name", "valuation_date",
                                 {"curve_name": "curve_name", "limits_group": "limits_group",
                                  "__ts_curve": "last_updated_timestamp"}, ref_filter=F.col("instrument_type").isNull())
    x = _parties(x, parties, {"legal_entity_name": "internal_bu", "counterparty": "external_bu"})
    x = lookups.effective_lookup(x, attributes, "portfolio", "portfolio", "valuation_date",
                                 {**DESK, "__ts_desk": "last_updated_timestamp"})
    checks = [("bench", "portfolio_attributes"), ("team", "portfolio_attributes"), ("desk_strategy", "portfolio_attributes"),
              ("trader", "portfolio_attributes"), ("counterparty", "counterparties"), ("legal_entity_name", "counterparties")]
    x = x.withColumn("data_status_description", quality.lookup_errors(checks))
    x = x.withColumns({
        "data_status": quality.row_status("data_status_description"),
        "refdata_datetime": quality.freshness(["__ts_curve", "__ts_legal_entity_name", "__ts_counterparty", "__ts_desk"]),
        "mr_delta": F.round("mr_delta", 0), "mr_gamma": F.round("mr_gamma", 0), "mr_vega": F.round("mr_vega", 0),
        "mr_theta": F.round("mr_theta", 0), "source": F.lit("power"), "deal_number": F.col("deal_number").cast("string"),
        "expo_type": F.col("toolset"),
    })
    return _layout(x, LIMITS_DETAIL)


#: Unit of a power hedge by its trade type: physical forwards in MWh, FX trades in their
#: currency, whose code comes with or without an underscore.
HEDGE_TRADE_UNITS = {"PFWD": "MWh", "FX_EUR": "EUR", "FX_GBP": "GBP", "FXEUR": "EUR", "FXGBP": "GBP"}
PHYSICAL_TRADE_TYPES = ["PFWD"]


def power_hedge_curve(hedges: DataFrame, curves: DataFrame) -> DataFrame:
    """Power hedge trades in the curve layout: junk lines (no price) dropped, unit by trade type
    (``Unknown`` without one), physical or financial flags, curve mapping, hedge quantity as the
    delta, quarter label, and trades active while their maturity is after the valuation date."""
    x = filters.drop_blank_rows(hedges, ["price"])
    x = _latest(x, "cob_date")
    unit = F.lit(None).cast("string")
    for trade_type, u in HEDGE_TRADE_UNITS.items():
        unit = F.when(F.col("trade_type") == trade_type, F.lit(u)).otherwise(unit)
    unit = F.when(F.col("trade_type").isNull(), F.lit("Unknown")).otherwise(F.coalesce(unit, F.col("trade_type")))
    x = lookups.equi_lookup(x, curves, "curve", "source_curve_name",
                            {"curve_name": "curve_name", "reporting_curve_name": "reporting_curve_name",
                             "limits_group": "limits_group"}, ref_filter=F.col("instrument_type").isNull())
    physical = F.col("trade_type").isin(PHYSICAL_TRADE_TYPES)
    status = F.when(F.col("maturity_end") > F.col("valuation_date"), F.lit("Active")).otherwise(F.lit(""))
    x = x.withColumns({
        "source": F.lit("power_hedge"), "portfolio": F.col("book"), "source_curve_name": F.col("curve"),
        "curve_delta_uom": unit, "unconformed_curve_delta_uom": unit, "curve_delta": F.col("hedge_quantity"),
        "unconformed_curve_delta": F.col("hedge_quantity"), "delta": F.col("hedge_quantity"), "conversion_rate": F.lit(1.0),
        "physical_financial": F.when(physical, F.lit("Physical")).otherwise(F.lit("Financial")),
        "physical_book": F.when(physical, F.col("book")), "financial_book": F.when(~physical, F.col("book")),
        "ph": F.coalesce(physical, F.lit(False)), "paper_bm": F.coalesce(~physical, F.lit(False)),
        "pricing_maturity_start": F.col("maturity_start"), "pricing_maturity_end": F.col("maturity_end"),
        "pricing_maturity_period": dates.month_label("maturity_start", " "),
        "pricing_maturity_qtr": dates.quarter_label("maturity_start"), "pricing_maturity_year": F.year("maturity_start"),
        "trade_status": status, "fixed_float": F.when(status == "Active", F.lit("Float")).otherwise(F.lit("")),
        "exposure": classify.any_nonzero(["hedge_quantity"]), "trade_id": F.col("trade_id").cast("string"),
        "reporting_currency": F.col("currency"), "exposure_type": F.lit("Curve"),
    })
    return _layout(x, CURVE_LAYOUT)


#: Party roles of a gas trade: output name -> column holding the party's short name.
GAS_PARTY_ROLES = {"internal_bu_name": "internal_bu", "counterparty": "external_bu", "legal_entity_name": "internal_le",
                   "external_le_name": "external_le", "broker_name": "broker"}


def gas_curve(gas: DataFrame, parties: DataFrame, rates: DataFrame, curves: DataFrame, as_of: dt.date = REPORT_AS_OF,
              business_unit: str = "LNG") -> DataFrame:
    """Gas risk in the curve layout: five party roles and unit aliases resolved first, then delta,
    gamma and vega converted to the business unit's standard unit (rate 1 when none applies)."""
    x = _latest(gas, "analysis_date")
    x = _parties(x, parties, GAS_PARTY_ROLES)
    x = resolve_unit(x, rates, "uom", "unconformed_curve_delta_uom")
    x = lookups.conformed_unit(x, units.conformed_units(rates, business_unit), "portfolio", "unconformed_curve_delta_uom",
                               out="curve_delta_uom", business_unit=business_unit)
    x = lookups.conversion_rate(x, units.distinct_rates(rates), "unconformed_curve_delta_uom", F.col("curve_delta_uom"),
                                out="__rate")
    rate = F.coalesce(F.col("__rate"), F.lit(1.0))
    x = lookups.equi_lookup(x, curves, "risk_factor_name", "source_curve_name",
                            {"curve_name": "curve_name", "reporting_curve_name": "reporting_curve_name",
                             "limits_group": "limits_group"}, ref_filter=F.col("instrument_type").isNull())
    x = x.withColumns({
        **_book_columns("portfolio"), **_active_float("grid_point_end_date_long", as_of),
        "source": F.lit("gas"), "book": F.col("portfolio"), "source_curve_name": F.col("risk_factor_name"),
        "conversion_rate": rate, "unconformed_curve_delta": F.col("delta"), "curve_delta": F.col("delta") * rate,
        "delta": F.col("delta") * rate, "gamma": F.col("gamma") * rate, "vega": F.col("vega") * rate,
        "reporting_curve_name": F.coalesce("reporting_curve_name", F.lit("Mapping not found")),
        "pricing_maturity_start": F.col("grid_point_start_date_long"), "pricing_maturity_end": F.col("grid_point_end_date_long"),
        "pricing_maturity_period": F.col("grid_point_name"),
        "pricing_maturity_qtr": dates.quarter_label("grid_point_end_date_long"),
        "pricing_maturity_year": F.year("grid_point_end_date_long"),
        "exposure": classify.any_nonzero(["delta", "gamma", "vega"]), "trade_id": F.col("deal_number").cast("string"),
        "trade_type": F.col("instrument_type"), "exposure_type": F.lit("Curve"),
    })
    if "contract_month" in x.columns:
        month = text.month_from_yyyymm("contract_month")
        x = x.withColumns({"delivery_month": F.date_format(month, "MM"), "delivery_year": F.date_format(month, "yyyy")})
    return _layout(x, CURVE_LAYOUT)
