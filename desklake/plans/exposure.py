"""Exposure chain: conform each risk feed, publish the limits and curve layouts, combine them,
and apply the limit rules.

Each job is one lazy plan from the typed inputs: latest run per date (aggregate + broadcast
semi-join), broadcast lookups against the small reference tables, native column expressions for
units and labels, and unions by name. Nothing is collected.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from desklake.functions import classify, dates, quality
from desklake.operators import filters, history, limits, lookups, runs, units
from desklake.operators.aggregates import global_freshness
from desklake.operators.sets import union_sources as stack
from desklake.plans.physical import unit_rules_of
from desklake.plans.risk import exposure_monthly_of, grid_point_totals_of, risk_summary_typed
from desklake.sources.tables import read_table

#: Date the sample reports treat as today for trade status.
REPORT_AS_OF = dt.date(2024, 6, 30)
DESK = {"bench": "bench", "team": "team", "desk_strategy": "strategy", "trader": "trader"}

#: The limits layout (56 columns): one row per exposure line, all sources alike.
LIMITS_LAYOUT = [
    ("source", "string"), ("valuation_date", "date"), ("portfolio", "string"), ("projection_index", "string"),
    ("risk_factor_name", "string"), ("limits_group", "string"), ("mr_delta", "double"), ("mr_delta_uom", "string"),
    ("mr_delta_conformed", "double"), ("mr_delta_conformed_uom", "string"), ("mr_delta_therms", "double"),
    ("mr_delta_mwh", "double"), ("mr_delta_mmbtu", "double"), ("mr_delta_bbl", "double"), ("mr_delta_eur", "double"),
    ("mr_delta_gbp", "double"), ("mr_gamma", "double"), ("mr_vega", "double"), ("mr_theta", "double"),
    ("market_value", "double"), ("conversion_rate", "double"), ("bucket_start_date", "date"), ("bucket_end_date", "date"),
    ("bucket_month", "string"), ("bucket_quarter", "string"), ("bucket_season", "string"), ("bucket_year", "string"),
    ("bucket_name", "string"), ("bucket_id", "int"), ("bucket_order", "int"), ("grid_point_id", "int"),
    ("grid_point_name", "string"), ("grid_point_start_date", "date"), ("grid_point_end_date", "date"),
    ("grid_point_month", "date"), ("counterparty", "string"), ("legal_entity_name", "string"), ("internal_bu", "string"),
    ("external_portfolio", "string"), ("price", "double"), ("price_uom", "string"), ("trade_status", "string"),
    ("trade_date", "date"), ("deal_number", "string"), ("instrument_type", "string"), ("expo_type", "string"),
    ("product_type", "string"), ("delta_unit_type", "string"), ("cargo_delivery_month", "int"),
    ("cargo_delivery_year", "int"), ("cargo_delivery_location", "string"), ("cargo_reference", "string"),
    ("source_strategy", "string"), ("liquid_window", "string"), ("run_datetime", "timestamp"),
    ("refdata_datetime", "timestamp"),
]
#: The detail form adds desk attributes and row status.
LIMITS_DETAIL = LIMITS_LAYOUT + [("bench", "string"), ("team", "string"), ("desk_strategy", "string"),
                                 ("trader", "string"), ("data_status", "string"), ("data_status_description", "string")]
LIMIT_DELTAS = ["mr_delta", "mr_delta_conformed", "mr_delta_therms", "mr_delta_mwh", "mr_delta_mmbtu", "mr_delta_bbl",
                "mr_delta_eur", "mr_delta_gbp"]

#: The curve layout (52 columns) published for curve exposure.
CURVE_LAYOUT = [
    ("source", "string"), ("valuation_date", "date"), ("cargo_reference", "string"), ("portfolio", "string"),
    ("source_curve_name", "string"), ("curve_name", "string"), ("trader_curve_type", "string"), ("curve_type", "string"),
    ("report_label", "string"), ("reporting_curve_name", "string"), ("limits_group", "string"), ("grid_point", "string"),
    ("book", "string"), ("physical_financial", "string"), ("physical_book", "string"), ("financial_book", "string"),
    ("ph", "boolean"), ("paper_bm", "boolean"), ("internal_bu", "string"), ("counterparty", "string"),
    ("reporting_currency", "string"), ("product_type", "string"), ("delta_type", "string"), ("delta_unit_type", "string"),
    ("exposure_type", "string"), ("pricing_maturity_start", "date"), ("pricing_maturity_end", "date"),
    ("pricing_maturity_period", "string"), ("pricing_maturity_qtr", "string"), ("pricing_maturity_year", "int"),
    ("conversion_rate", "double"), ("unconformed_curve_delta", "double"), ("unconformed_curve_delta_uom", "string"),
    ("curve_delta", "double"), ("curve_delta_uom", "string"), ("price", "double"), ("price_uom", "string"),
    ("trade_status", "string"), ("fixed_float", "string"), ("delivery_month", "string"), ("delivery_year", "string"),
    ("delta", "double"), ("gamma", "double"), ("vega", "double"), ("exposure", "boolean"), ("trade_date", "date"),
    ("trade_id", "string"), ("trade_type", "string"), ("commodity", "string"), ("run_datetime", "timestamp"),
    ("legal_entity_name", "string"), ("source_strategy", "string"),
]


def _layout(df: DataFrame, layout: list[tuple[str, str]]) -> DataFrame:
    return df.select([(F.col(n) if n in df.columns else F.lit(None)).cast(t).alias(n) for n, t in layout])


def latest_risk(spark: SparkSession, base: str) -> DataFrame:
    """Typed risk summary reduced to the latest run of each analysis date."""
    return runs.latest_run(risk_summary_typed(spark, base), ["analysis_date"], "run_datetime")


def latest_physical(spark: SparkSession, base: str) -> DataFrame:
    """Physical exposure reduced to the latest run of each valuation date."""
    return runs.latest_run(read_table(spark, base, "physical_exposure"), ["current_cob_date"], "run_datetime")


# ---- conformed risk (paper) ------------------------------------------------------------------

def conform_risk(latest: DataFrame, rates: DataFrame, parties: DataFrame, attributes: DataFrame,
                 dated_parties: bool = True) -> DataFrame:
    """Conformed risk rows: desk attributes with status, legal entity, delta in four energy units
    and two currencies, bucket labels, grid month, rounded Greeks and a reference-data stamp."""
    x = latest.withColumnRenamed("analysis_date", "valuation_date")
    x = lookups.effective_lookup_status(x, attributes, "portfolio", "portfolio", "valuation_date", DESK,
                                        "portfolio_attributes").drop("portfolio_attributes_refdata_datetime")
    x = lookups.effective_lookup(x, parties, "internal_bu", "short_name", "valuation_date" if dated_parties else None,
                                 {"legal_entity_name": "long_name"})
    x = x.withColumn("mr_delta_uom", classify.currency_unit("uom", "risk_factor_name"))
    x = units.multi_unit_delta(x, rates, "mr_delta", "uom", "risk_factor_name", "valuation_date")
    x = x.withColumns({
        "mr_delta_eur": F.round(classify.currency_delta("mr_delta", "uom", "risk_factor_name", "EUR", otherwise=None), 0),
        "mr_delta_gbp": F.round(classify.currency_delta("mr_delta", "uom", "risk_factor_name", "GBP", otherwise=None), 0),
        "bucket_month": dates.month_label("bucket_end_date", " "),
        "bucket_quarter": dates.quarter_label("bucket_end_date"),
        "bucket_season": dates.season_label("bucket_end_date"),
        "bucket_year": dates.year_label("bucket_end_date"),
        "grid_point_month": dates.month_start("grid_point_start_date"),
        "refdata_datetime": global_freshness([rates, parties, attributes]).scalar(),
    })
    return x.withColumns({c: F.round(c, 0) for c in ["mr_delta", "mr_gamma", "mr_vega", "mr_theta", "market_value"]})


CONFORMED_COLUMNS = [
    "valuation_date", "business_unit", "portfolio", "bench", "team", "desk_strategy", "trader", "data_status",
    "data_status_description", "internal_bu", "legal_entity_name", "currency_id", "instrument_type", "toolset",
    "external_portfolio", "projection_index", "risk_factor_name", "uom", "mr_delta_uom", "grid_point_id",
    "grid_point_name", "grid_point_start_date", "grid_point_end_date", "grid_point_month", "bucket_name", "bucket_id",
    "bucket_order", "bucket_start_date", "bucket_end_date", "bucket_month", "bucket_quarter", "bucket_season",
    "bucket_year", "mr_delta", "mr_delta_therms", "mr_delta_mwh", "mr_delta_mmbtu", "mr_delta_bbl", "mr_delta_eur",
    "mr_delta_gbp", "mr_gamma", "mr_vega", "mr_theta", "market_value", "run_datetime", "refdata_datetime",
]


def merge_conformed_history(typed: DataFrame, rates: DataFrame, parties: DataFrame, attributes: DataFrame, path: str,
                            loaded_at: dt.datetime) -> None:
    """Conform the latest run of every date in ``typed`` and put it into the history at ``path``, where it replaces
    that date. Dates without new rows keep what they have.

    The history outlives party versions, so legal entities are looked up whatever their dates, and currency deltas
    follow the risk factor alone.
    """
    latest = runs.latest_run(typed.where("analysis_date IS NOT NULL AND run_datetime IS NOT NULL"), ["analysis_date"], "run_datetime")
    x = conform_risk(latest, rates, parties, attributes, dated_parties=False)
    x = x.withColumns({f"mr_delta_{ccy.lower()}": F.when(F.col("risk_factor_name") == factor, F.col("mr_delta"))
                       for factor, ccy in classify.FX_ROUTES.items()})
    history.write_partitions(history.stamp(x.select(*CONFORMED_COLUMNS), loaded_at), path, ["valuation_date"])


def exposure_conformed_of(spark: SparkSession, base: str) -> DataFrame:
    return conform_risk(latest_risk(spark, base), read_table(spark, base, "unit_conversions"),
                        read_table(spark, base, "counterparties"), read_table(spark, base, "portfolio_attributes"))


def exposure_conformed(spark: SparkSession, base: str) -> DataFrame:
    """Conformed risk summary of the latest runs."""
    return exposure_conformed_of(spark, base).select(*CONFORMED_COLUMNS)


def multi_unit_delta(spark: SparkSession, base: str) -> DataFrame:
    """Each risk row's delta restated in Therms, MWh, MMBtu and BBL (rounded; coal at 0)."""
    t = risk_summary_typed(spark, base).select("source_file", "line_number", "analysis_date", "uom", "risk_factor_name",
                                               "mr_delta")
    out = units.multi_unit_delta(t, read_table(spark, base, "unit_conversions"), "mr_delta", "uom",
                                 "risk_factor_name", "analysis_date")
    return out.drop("analysis_date")


def conformed_unit(spark: SparkSession, base: str, business_unit: str = "LNG") -> DataFrame:
    """Each risk row's unit mapped to its business-unit family's standard unit (unmapped units stay)."""
    t = risk_summary_typed(spark, base).select("source_file", "line_number", "business_unit", "uom")
    table = units.conformed_units(read_table(spark, base, "unit_conversions"), business_unit)
    return lookups.conformed_unit(t, table, "business_unit", "uom", business_unit=business_unit)


# ---- limits layout ---------------------------------------------------------------------------

CURRENCIES = ["EUR", "GBP"]


def paper_limits(conformed: DataFrame, curves: DataFrame, rates: DataFrame, as_of: dt.date = REPORT_AS_OF,
                 limits_fallback: str = "curve_name", business_unit: str = "LNG") -> DataFrame:
    """Conformed paper risk in the limits layout: limits group from the option-curve mapping, else
    the plain curve mapping's ``limits_fallback`` column, else ``unmapped``; conformed delta at the
    business unit's standard unit (EUR and GBP pass at rate 1; a missing rate gives NULL)."""
    x = conformed.withColumn("projection_index", F.coalesce("projection_index", "risk_factor_name"))
    x = lookups.equi_lookup(x, curves, ["instrument_type", "risk_factor_name"], ["instrument_type", "source_curve_name"],
                            {"__opt_limits": "limits_group"}, ref_filter=F.col("instrument_type").isNotNull())
    x = lookups.equi_lookup(x, curves, "projection_index", "source_curve_name", {"__plain_limits": limits_fallback},
                            ref_filter=F.col("instrument_type").isNull())
    x = x.withColumn("limits_group", F.when(F.col("__opt_limits").isNull(), F.coalesce("__plain_limits", F.lit("unmapped")))
                     .otherwise(F.col("__opt_limits")))
    x = lookups.conformed_unit(x, units.conformed_units(rates, business_unit), "business_unit", "mr_delta_uom",
                               out="__conf", business_unit=business_unit)
    x = lookups.conversion_rate(x, units.distinct_rates(rates), "mr_delta_uom", F.col("__conf"), out="__rate")
    ccy = F.col("mr_delta_uom").isin(CURRENCIES)
    x = x.withColumns({
        "mr_delta_conformed": F.when(ccy, F.col("mr_delta")).otherwise(F.col("mr_delta") * F.col("__rate")),
        "conversion_rate": F.when(ccy, F.lit(1.0)).otherwise(F.col("__rate")),
        "mr_delta_conformed_uom": F.when(ccy, F.col("mr_delta_uom")).otherwise(F.col("__conf")),
        "trade_status": dates.active_status("bucket_end_date", as_of),
        "source": F.lit("paper"), "price": F.lit(0.0), "liquid_window": F.lit("Yes"),
        "expo_type": F.col("toolset"),
    })
    return _layout(x, LIMITS_DETAIL)


def exposure_paper(spark: SparkSession, base: str) -> DataFrame:
    """Conformed paper exposure in the limits layout."""
    return paper_limits(exposure_conformed_of(spark, base), read_table(spark, base, "curve_map"),
                        read_table(spark, base, "unit_conversions"))


#: Physical units whose delta converts among the energy columns, with their conversion-table names.
PHYSICAL_ENERGY_UNITS = {"Th": "Therms", "MWh": "MWh", "MMBtu": "MMBtu"}


def physical_limits(latest: DataFrame, curves: DataFrame, rates: DataFrame, attributes: DataFrame,
                    as_of: dt.date = REPORT_AS_OF) -> DataFrame:
    """Physical cargo exposure in the limits layout (detail form): curve mapping, unit rules,
    energy and barrel columns from the rounded delta, calendar labels, desk attributes and status."""
    x = latest.withColumnRenamed("current_cob_date", "valuation_date")
    x = lookups.equi_lookup(x, curves, "curve_name", "source_curve_name",
                            {"mapped_curve_name": "curve_name", "reporting_curve_name": "reporting_curve_name",
                             "limits_group": "limits_group", "__curve_ts": "last_updated_timestamp"},
                            ref_filter=F.col("instrument_type").isNull())
    x = unit_rules_of(x, rates)
    x = lookups.effective_lookup_status(x, attributes, "book", "portfolio", "valuation_date", DESK, "portfolio_attributes")
    u = F.col("curve_delta_uom")
    energy_unit = F.lit(None).cast("string")
    for src, name in PHYSICAL_ENERGY_UNITS.items():
        energy_unit = F.when(u == src, F.lit(name)).otherwise(energy_unit)
    x = x.withColumn("mr_delta", F.round("curve_delta", 0)).withColumn("__energy_uom", energy_unit)
    energy = {name: unit for name, unit in units.DELTA_UNITS.items() if name != "bbl"}
    x = units.rates_to(x, rates, "__energy_uom", {f"__r_{name}": unit for name, unit in energy.items()}, "valuation_date")
    for name in energy:
        x = x.withColumn(f"mr_delta_{name}", F.when(F.col("__energy_uom").isNotNull(),
                                                    F.coalesce(F.col("mr_delta") * F.col(f"__r_{name}"), F.lit(0.0)))
                         .otherwise(F.lit(0.0)))
    x = units.rates_to(x, rates, "curve_delta_uom", {"__r_bbl": "BBL"}, "valuation_date")
    x = x.withColumns({
        "mr_delta_bbl": F.when(u == "bbl", F.col("mr_delta"))
                         .when(u.isin("Th", "Tonnes"), F.coalesce(F.col("mr_delta") * F.col("__r_bbl"), F.lit(0.0)))
                         .otherwise(F.lit(0.0)),
        "mr_delta_eur": F.when(u == "EUR", F.col("mr_delta")).otherwise(F.lit(0.0)),
        "mr_delta_gbp": F.when(u == "GBP", F.col("mr_delta")).otherwise(F.lit(0.0)),
        "mr_delta_uom": u, "mr_delta_conformed": F.col("curve_delta") * F.col("conversion_rate"),
        "mr_delta_conformed_uom": F.col("conformed_uom"),
        "bucket_start_date": F.col("pricing_maturity_start"), "bucket_end_date": F.col("pricing_maturity_end"),
        "bucket_month": dates.month_label("pricing_maturity_end"), "bucket_quarter": dates.quarter_label("pricing_maturity_end"),
        "bucket_season": dates.season_label("pricing_maturity_end"), "bucket_year": dates.year_label("pricing_maturity_end"),
        "bucket_name": F.col("pricing_maturity_period"), "grid_point_month": dates.month_start("pricing_maturity_start"),
        "cargo_delivery_month": F.month("delivery_start_date"), "cargo_delivery_year": F.year("delivery_start_date"),
        "liquid_window": dates.liquid_window("pricing_maturity_start", "valuation_date"),
        "trade_status": dates.active_status("pricing_maturity_end", as_of),
        "refdata_datetime": quality.freshness(["__curve_ts", "portfolio_attributes_refdata_datetime"]),
        "source": F.lit("physical"), "portfolio": F.col("book"), "projection_index": F.col("index_name"),
        "risk_factor_name": F.col("mapped_curve_name"), "legal_entity_name": F.col("legal_entity"),
        "deal_number": F.col("trade_id").cast("string"), "expo_type": F.col("exposure_type"),
        "source_strategy": F.col("strategy"),
    })
    return _layout(x, LIMITS_DETAIL)


def exposure_physical(spark: SparkSession, base: str) -> DataFrame:
    """Physical cargo exposure conformed to the limits layout, with desk attributes and status."""
    return physical_limits(latest_physical(spark, base), read_table(spark, base, "curve_map"),
                           read_table(spark, base, "unit_conversions"), read_table(spark, base, "portfolio_attributes"))


def exposure_combined_of(frames: list[DataFrame]) -> DataFrame:
    """The conformed feeds stacked in the limits layout (UNION ALL by name)."""
    return stack(frames, LIMITS_LAYOUT)


def for_limits(combined: DataFrame, params: DataFrame) -> DataFrame:
    """Limits exposure: drop limits group ``n/a`` (NULL kept) and illiquid rows (NULL dropped),
    split lagged indices into weighted legs, add hub mirrors to that result, round the deltas."""
    x = combined.where(F.col("limits_group").isNull() | (F.col("limits_group") != "n/a"))
    x = x.where(F.col("liquid_window").isin("Yes", dates.LIQUID))
    x = limits.lagged_index_split(x, params, LIMIT_DELTAS)
    x = limits.hub_mirror(x, params, LIMIT_DELTAS, date_col="valuation_date")
    return x.withColumns({c: F.round(c, 0) for c in LIMIT_DELTAS})


def lagged_index_split(spark: SparkSession, base: str) -> DataFrame:
    """Paper limits rows with lagged oil indices replaced by their weighted, shifted legs."""
    return limits.lagged_index_split(exposure_paper(spark, base), read_table(spark, base, "limit_parameters"),
                                     LIMIT_DELTAS)


# ---- dashboard -------------------------------------------------------------------------------

SUMMARY_EXCLUDED_UNITS = ["BBL", "GAL", "EUR", "GBP"]
SUMMARY_EXCLUDED_FACTORS = ["DummyRF", "FX_EUR", "FX_GBP", "Unknown"]
#: Risk factors left out for the European gas bench (or a row without a bench).
SUMMARY_BENCH_EXCLUSIONS = ("European Gas", ["EMISSIONS", "GERMAN POWER", "SPAIN POWER", "BRENT"])
SUMMARY_KEYS = ["valuation_date", "bench", "team", "desk_strategy", "trader", "portfolio", "grid_point_month",
                "bucket_name", "risk_factor_name"]


def exposure_summary_of(conformed: DataFrame) -> DataFrame:
    """Energy deltas summed per date, desk attributes, portfolio, grid month, bucket and risk
    factor, after the scope exclusions; newest date first, then bench."""
    bench, excluded = SUMMARY_BENCH_EXCLUSIONS
    # Rows without a unit or a risk factor can't be placed in scope, so they go too.
    x = conformed.where(~F.col("mr_delta_uom").isin(SUMMARY_EXCLUDED_UNITS))
    x = x.where(~F.col("risk_factor_name").isin(SUMMARY_EXCLUDED_FACTORS))
    bench_hit = F.col("bench").isNull() | (F.col("bench") == bench)
    x = x.where(~(bench_hit & F.coalesce(F.col("risk_factor_name").isin(excluded), F.lit(False))))
    out = x.groupBy(*SUMMARY_KEYS).agg(F.sum("mr_delta_mwh").alias("mr_delta_mwh"),
                                       F.sum("mr_delta_mmbtu").alias("mr_delta_mmbtu"),
                                       F.sum("mr_delta_therms").alias("mr_delta_therms"))
    return out.orderBy(F.col("valuation_date").desc(), F.col("bench").asc_nulls_last())


def exposure_summary(spark: SparkSession, base: str) -> DataFrame:
    """Desk exposure dashboard over the conformed risk."""
    return exposure_summary_of(exposure_conformed_of(spark, base))


# ---- monthly and curve layout ----------------------------------------------------------------

def monthly_conformed(monthly: DataFrame, rates: DataFrame, parties: DataFrame) -> DataFrame:
    """Monthly exposure with legal entity and unrounded delta in four energy units and two
    currencies (0 when the unit is known but has no rate to a target)."""
    x = lookups.effective_lookup(monthly, parties, "internal_bu", "short_name", "analysis_date",
                                 {"legal_entity_name": "long_name"})
    x = x.withColumn("mr_delta_uom", classify.currency_unit("uom", "risk_factor_name"))
    x = units.multi_unit_delta(x, rates, "mr_delta", "uom", "risk_factor_name", "analysis_date", rounded=False,
                               known_pair_zero=True)
    return x.withColumns({
        "mr_delta_eur": classify.currency_delta("mr_delta", "uom", "risk_factor_name", "EUR"),
        "mr_delta_gbp": classify.currency_delta("mr_delta", "uom", "risk_factor_name", "GBP"),
    })


def exposure_monthly_conformed_of(spark: SparkSession, base: str) -> DataFrame:
    monthly = exposure_monthly_of(grid_point_totals_of(risk_summary_typed(spark, base)))
    return monthly_conformed(monthly, read_table(spark, base, "unit_conversions"), read_table(spark, base, "counterparties"))


MONTHLY_CONFORMED_COLUMNS = [
    "analysis_date", "business_unit", "portfolio", "internal_bu", "currency_id", "instrument_type", "toolset",
    "projection_index", "uom", "risk_factor_name", "grid_point_start_date", "grid_point_end_date", "bucket_start_date",
    "bucket_end_date", "days", "mr_delta", "mr_gamma", "mr_vega", "mr_theta", "market_value", "legal_entity_name",
    "mr_delta_uom", "mr_delta_therms", "mr_delta_mwh", "mr_delta_mmbtu", "mr_delta_bbl", "mr_delta_eur", "mr_delta_gbp"]


def exposure_monthly_conformed(spark: SparkSession, base: str) -> DataFrame:
    """Monthly exposure with legal entity and deltas in energy units and currencies."""
    return exposure_monthly_conformed_of(spark, base).select(*MONTHLY_CONFORMED_COLUMNS)


def _book_columns(book: Column | str) -> dict[str, Column]:
    kind = classify.physical_financial(book)
    return {"physical_financial": kind, "financial_book": classify.book_for(book, kind, "Financial"),
            "physical_book": classify.book_for(book, kind, "Physical"),
            "ph": classify.ends_with_any(book, ["_PH", "- PH"]), "paper_bm": classify.ends_with_any(book, ["_PH", "_BM"])}


def _active_float(end: str, as_of: dt.date) -> dict[str, Column]:
    status = dates.active_status(end, as_of, strict=True, inactive="")
    return {"trade_status": status, "fixed_float": F.when(status == "Active", F.lit("Float")).otherwise(F.lit(""))}


def curve_paper(monthly_conf: DataFrame, curves: DataFrame, rates: DataFrame, as_of: dt.date = REPORT_AS_OF,
                business_unit: str = "LNG", strict: bool = True) -> DataFrame:
    """Monthly paper exposure of one business-unit family in the curve layout. Delta is converted
    to the family's standard unit; gamma and vega are published unconverted. In strict mode a
    unit pair without a rate fails the job that computes its rows, naming the pair."""
    x = filters.scope_filter(monthly_conf, exclude={"uom": [], "risk_factor_name": []},
                             prefixes={"business_unit": business_unit})
    x = lookups.override_lookup(x, curves, out="reporting_curve_name", default=None)
    x = lookups.override_lookup(x, curves, out="limits_group", value_col="limits_group", default=None)
    x = lookups.equi_lookup(x, curves, "risk_factor_name", "source_curve_name", {"curve_name": "curve_name"},
                            ref_filter=F.col("instrument_type").isNull())
    x = lookups.conformed_unit(x, units.conformed_units(rates, business_unit), "business_unit", "mr_delta_uom",
                               out="curve_delta_uom", business_unit=business_unit)
    x = lookups.conversion_rate(x, units.distinct_rates(rates), "mr_delta_uom", F.col("curve_delta_uom"),
                                out="conversion_rate")
    if strict:
        x = x.withColumn("conversion_rate", lookups.required_rate("mr_delta_uom", "curve_delta_uom", "conversion_rate"))
    x = x.withColumns({
        **_book_columns("portfolio"), **_active_float("bucket_end_date", as_of),
        "source": F.lit("paper"), "valuation_date": F.col("analysis_date"), "book": F.col("portfolio"),
        "source_curve_name": F.col("risk_factor_name"), "grid_point": F.date_format("bucket_start_date", "yyyy-MM"),
        "exposure_type": F.when(F.col("portfolio") == "FX", F.lit("FX")).otherwise(F.lit("Curve")),
        "pricing_maturity_start": F.col("bucket_start_date"), "pricing_maturity_end": F.col("bucket_end_date"),
        "pricing_maturity_period": dates.month_label("bucket_end_date", " "),
        "pricing_maturity_qtr": dates.quarter_label("bucket_end_date"),
        "pricing_maturity_year": F.year("bucket_end_date"),
        "unconformed_curve_delta": F.col("mr_delta"), "unconformed_curve_delta_uom": F.col("mr_delta_uom"),
        "curve_delta": F.col("mr_delta") * F.col("conversion_rate"), "delta": F.col("mr_delta") * F.col("conversion_rate"),
        "gamma": F.col("mr_gamma"), "vega": F.col("mr_vega"),
        "exposure": classify.any_nonzero(["mr_delta", "mr_gamma", "mr_vega"]),
        "reporting_currency": F.col("currency_id"), "trade_type": F.col("instrument_type"),
        "delivery_month": F.date_format("bucket_start_date", "MM"), "delivery_year": F.date_format("bucket_start_date", "yyyy"),
    })
    return _layout(x, CURVE_LAYOUT)


def curve_exposure_paper(spark: SparkSession, base: str) -> DataFrame:
    """Monthly paper exposure of LNG business units in the curve layout."""
    return curve_paper(exposure_monthly_conformed_of(spark, base), read_table(spark, base, "curve_map"),
                       read_table(spark, base, "unit_conversions"))


UNMAPPED_CURVE = "Mapping not found"


def curve_physical(latest: DataFrame, curves: DataFrame, rates: DataFrame, as_of: dt.date = REPORT_AS_OF) -> DataFrame:
    """Physical cargo exposure in the curve layout, unrounded; an unmapped reporting curve reads
    ``Mapping not found``."""
    x = latest.withColumnRenamed("current_cob_date", "valuation_date").withColumnRenamed("curve_name", "source_curve_name")
    x = lookups.equi_lookup(x, curves, "source_curve_name", "source_curve_name",
                            {"curve_name": "curve_name", "reporting_curve_name": "reporting_curve_name",
                             "limits_group": "limits_group"}, ref_filter=F.col("instrument_type").isNull())
    x = unit_rules_of(x.withColumn("curve_name_for_rules", F.col("source_curve_name")), rates,
                      curve_col="curve_name_for_rules").drop("curve_name_for_rules")
    x = x.withColumns({
        **_book_columns("book"), **_active_float("pricing_maturity_end", as_of),
        "source": F.lit("physical"), "portfolio": F.col("book"),
        "reporting_curve_name": F.coalesce(F.col("reporting_curve_name"), F.lit(UNMAPPED_CURVE)),
        "unconformed_curve_delta": F.col("curve_delta"), "unconformed_curve_delta_uom": F.col("curve_delta_uom"),
        "curve_delta": F.col("curve_delta") * F.col("conversion_rate"), "delta": F.col("curve_delta") * F.col("conversion_rate"),
        "pricing_maturity_qtr": dates.quarter_label("pricing_maturity_end"),
        "pricing_maturity_year": F.year("pricing_maturity_end"),
        "exposure": classify.any_nonzero(["curve_delta"]), "counterparty": F.col("counterparty"),
        "legal_entity_name": F.col("legal_entity"), "trade_id": F.col("trade_id").cast("string"),
        "source_strategy": F.col("strategy"), "grid_point": F.col("pricing_maturity_period"),
        "delivery_month": F.date_format("delivery_start_date", "MM"),
        "delivery_year": F.date_format("delivery_start_date", "yyyy"),
    }).withColumn("curve_delta_uom", F.col("conformed_uom"))
    return _layout(x, CURVE_LAYOUT)


def curve_exposure_physical(spark: SparkSession, base: str) -> DataFrame:
    """Physical cargo exposure in the curve layout."""
    return curve_physical(latest_physical(spark, base), read_table(spark, base, "curve_map"),
                          read_table(spark, base, "unit_conversions"))


def curve_combined_of(frames: list[DataFrame]) -> DataFrame:
    """Curve-layout exposures stacked, without reporting curve ``n/a`` or NULL."""
    out = stack(frames, CURVE_LAYOUT)
    return out.where(F.col("reporting_curve_name").isNotNull() & (F.col("reporting_curve_name") != "n/a"))


# ---- stacked sources -------------------------------------------------------------------------

UNION_CONTRACT = [("source", "string"), ("valuation_date", "date"), ("portfolio", "string"), ("risk_factor", "string"),
                  ("delta", "double"), ("delta_uom", "string"), ("start_date", "date"), ("end_date", "date"),
                  ("run_datetime", "timestamp")]


def union_sources(spark: SparkSession, base: str) -> DataFrame:
    """Paper risk rows and physical exposure rows projected to one contract and stacked."""
    paper = risk_summary_typed(spark, base).select(
        F.lit("paper").alias("source"), F.col("analysis_date").alias("valuation_date"), "portfolio",
        F.col("risk_factor_name").alias("risk_factor"), "delta", F.col("uom").alias("delta_uom"),
        F.col("grid_point_start_date").alias("start_date"), F.col("grid_point_end_date").alias("end_date"), "run_datetime")
    phys = read_table(spark, base, "physical_exposure").select(
        F.lit("physical").alias("source"), F.col("current_cob_date").alias("valuation_date"), F.col("book").alias("portfolio"),
        F.col("curve_name").alias("risk_factor"), F.col("curve_delta").alias("delta"),
        F.col("curve_delta_uom").alias("delta_uom"), F.col("pricing_maturity_start").alias("start_date"),
        F.col("pricing_maturity_end").alias("end_date"), "run_datetime")
    return stack([paper, phys], UNION_CONTRACT)


def union_sources_sql() -> str:
    from desklake.plans.risk import RISK_SUMMARY_TYPED_SQL
    return f"""
SELECT 'paper' AS source, analysis_date AS valuation_date, portfolio, risk_factor_name AS risk_factor, delta,
       uom AS delta_uom, grid_point_start_date AS start_date, grid_point_end_date AS end_date, run_datetime
FROM ({RISK_SUMMARY_TYPED_SQL})
UNION ALL
SELECT 'physical', current_cob_date, book, curve_name, curve_delta, curve_delta_uom, pricing_maturity_start,
       pricing_maturity_end, run_datetime
FROM physical_exposure"""


#: Stacked paper and physical rows computed in SQL.
UNION_SOURCES_SQL = union_sources_sql()


# ---- reference SQL (DuckDB, tables registered as views under their names) ------------------

def _multi_unit_delta_sql() -> str:
    from desklake.plans.risk import RISK_SUMMARY_TYPED_SQL
    joins, cols = [], []
    for name, unit in units.DELTA_UNITS.items():
        joins.append(f"""LEFT JOIN r AS {name} ON {name}.from_unit = t.uom AND {name}.to_unit = '{unit}'
  AND t.analysis_date IS NOT NULL AND ({name}.start_date IS NULL OR {name}.start_date <= t.analysis_date)
  AND ({name}.end_date IS NULL OR t.analysis_date <= {name}.end_date)""")
        rate = f"CASE WHEN t.uom = '{unit}' THEN 1.0 ELSE {name}.conversion END"
        value = f"round(t.mr_delta * {rate})"
        if name == "bbl":
            cols.append(f"coalesce({value}, 0.0) AS mr_delta_{name}")
        else:
            cols.append(f"CASE WHEN t.risk_factor_name = 'API2' THEN 0.0 ELSE {value} END AS mr_delta_{name}")
    return f"""
WITH t AS ({RISK_SUMMARY_TYPED_SQL}),
r AS (SELECT DISTINCT from_unit, to_unit, conversion, start_date, end_date FROM unit_conversions)
SELECT t.source_file, t.line_number, t.uom, t.risk_factor_name, t.mr_delta, {", ".join(cols)}
FROM t {" ".join(joins)}"""


#: Multi-unit delta (rounded, coal at 0, BBL 0 when missing) computed in SQL.
MULTI_UNIT_DELTA_SQL = _multi_unit_delta_sql()


def _conformed_unit_sql() -> str:
    from desklake.plans.risk import RISK_SUMMARY_TYPED_SQL
    cases = " ".join(f"WHEN unit_type = '{k}' THEN '{v}'" for k, v in units.STANDARD_UNITS.items())
    return f"""
WITH t AS ({RISK_SUMMARY_TYPED_SQL}),
c AS (SELECT DISTINCT from_unit, CASE {cases} END AS conformed FROM unit_conversions
      WHERE CASE {cases} END IS NOT NULL)
SELECT t.source_file, t.line_number, t.business_unit, t.uom, coalesce(c.conformed, t.uom) AS conformed_uom
FROM t LEFT JOIN c ON c.from_unit = t.uom"""


#: Conformed unit of each risk row (LNG family, standard unit by unit type) computed in SQL.
CONFORMED_UNIT_SQL = _conformed_unit_sql()


def _monthly_conformed_sql() -> str:
    from desklake.plans.risk import EXPOSURE_MONTHLY_SQL
    joins, cols = [], []
    for name, unit in units.DELTA_UNITS.items():
        joins.append(f"""LEFT JOIN r AS {name} ON {name}.from_unit = m.uom AND {name}.to_unit = '{unit}'
  AND m.analysis_date IS NOT NULL AND ({name}.start_date IS NULL OR {name}.start_date <= m.analysis_date)
  AND ({name}.end_date IS NULL OR m.analysis_date <= {name}.end_date)""")
        rate = f"CASE WHEN m.uom = '{unit}' THEN 1.0 ELSE {name}.conversion END"
        cols.append(f"CASE WHEN m.uom IS NOT NULL AND ({rate}) IS NULL THEN 0.0 ELSE m.mr_delta * ({rate}) END "
                    f"AS mr_delta_{name}")
    fx = "m.uom = 'Currency' AND m.risk_factor_name = 'FX_{c}'"
    return f"""
WITH m AS ({EXPOSURE_MONTHLY_SQL}),
r AS (SELECT DISTINCT from_unit, to_unit, conversion, start_date, end_date FROM unit_conversions)
SELECT m.*, le.long_name AS legal_entity_name,
       CASE WHEN {fx.format(c='EUR')} THEN 'EUR' WHEN {fx.format(c='GBP')} THEN 'GBP' ELSE m.uom END AS mr_delta_uom,
       {", ".join(cols)},
       CASE WHEN {fx.format(c='EUR')} THEN m.mr_delta ELSE 0.0 END AS mr_delta_eur,
       CASE WHEN {fx.format(c='GBP')} THEN m.mr_delta ELSE 0.0 END AS mr_delta_gbp
FROM m
LEFT JOIN counterparties le ON le.short_name = m.internal_bu AND m.analysis_date IS NOT NULL
 AND (le.start_date IS NULL OR le.start_date <= m.analysis_date) AND (le.end_date IS NULL OR m.analysis_date <= le.end_date)
{" ".join(joins)}"""


#: Monthly exposure with legal entity and unrounded deltas per unit and currency, in SQL.
EXPOSURE_MONTHLY_CONFORMED_SQL = _monthly_conformed_sql()
