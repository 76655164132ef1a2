"""Exposure from the gas, power and hedge desks' own extracts, and the combinations of all feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from desklake.functions.numbers import parse_number
from desklake.plans import exposure, gas_power
from desklake.plans.risk import risk_summary_typed
from desklake.sources.tables import read_table

#: How each desk writes dates in its extract.
GAS_DATES, POWER_DATES = "dd/MM/yyyy", "yyyy-MM-dd"
DATES = ["analysis_date", "trade_date", "grid_point_start_date", "grid_point_end_date", "grid_point_start_date_long",
         "grid_point_end_date_long", "bucket_start_date", "bucket_end_date"]
NUMBERS = ["delta", "gamma", "vega", "theta", "mr_delta", "mr_gamma", "mr_vega", "mr_theta", "market_value"]


def type_desk_risk(raw: DataFrame, date_pattern: str) -> DataFrame:
    """A desk's risk extract with typed dates, numbers and deal numbers; text that doesn't parse is NULL.

    The extracts name a party by its business unit only, so its legal entity is looked up by that name.
    """
    run = F.try_to_timestamp(F.concat("run_datetime", F.lit("+00:00")), F.lit("yyyy-MM-dd HH:mm:ssXXX"))
    typed = raw.withColumns({
        "run_datetime": run, "deal_number": F.col("deal_tracking_num").try_cast("long"),
        **{c: F.try_to_date(c, date_pattern) for c in DATES}, **{c: parse_number(c) for c in NUMBERS},
        "internal_le": F.col("internal_bu"), "external_le": F.col("external_bu"),
    })
    return typed.withColumn("contract_month", F.date_format("grid_point_start_date", "yyyyMM").cast("int"))


def gas_risk(spark: SparkSession, base: str) -> DataFrame:
    return type_desk_risk(read_table(spark, base, "gas_risk_raw"), GAS_DATES)


def power_risk(spark: SparkSession, base: str) -> DataFrame:
    return type_desk_risk(read_table(spark, base, "power_risk_raw"), POWER_DATES)


def type_hedges(trades: DataFrame) -> DataFrame:
    """Power hedge trades under the names of the curve mapping; a trade matures at the end of its
    delivery month. The trades name no reporting currency."""
    return trades.select(
        "run_datetime", F.col("calculation_date").alias("cob_date"), "trade_id", F.col("trade_type_code").alias("trade_type"),
        F.col("book_name").alias("book"), F.col("counterparty_name").alias("counterparty"),
        F.col("curve_short_name").alias("curve"), F.col("valuation_price").alias("price"),
        F.col("hedge_qty").alias("hedge_quantity"), F.col("delivery_from").alias("maturity_start"),
        F.last_day("delivery_from").alias("maturity_end"), F.lit(None).cast("string").alias("currency"), "trade_date")


def _lookups(spark: SparkSession, base: str) -> dict[str, DataFrame]:
    return {"rates": read_table(spark, base, "unit_conversions"), "curves": read_table(spark, base, "curve_map"),
            "parties": read_table(spark, base, "counterparties")}


def exposure_gas(spark: SparkSession, base: str) -> DataFrame:
    """Gas risk conformed to the limits layout."""
    return gas_power.gas_limits(gas_risk(spark, base), **_lookups(spark, base),
                                attributes=read_table(spark, base, "portfolio_attributes"))


def exposure_power(spark: SparkSession, base: str) -> DataFrame:
    """Power risk conformed to the limits layout, in MWh."""
    return gas_power.power_limits(power_risk(spark, base), **_lookups(spark, base),
                                  attributes=read_table(spark, base, "portfolio_attributes"))


def exposure_power_hedge(spark: SparkSession, base: str) -> DataFrame:
    """Power hedge trades in the curve layout."""
    return gas_power.power_hedge_curve(type_hedges(read_table(spark, base, "power_hedge_trades")),
                                       read_table(spark, base, "curve_map"))


def curve_exposure_gas(spark: SparkSession, base: str) -> DataFrame:
    """Gas risk in the curve layout."""
    return gas_power.gas_curve(gas_risk(spark, base), **_lookups(spark, base))


def exposure_combined(spark: SparkSession, base: str) -> DataFrame:
    """Paper, physical, gas and power exposure in the limits layout; each comes from its own extract."""
    return exposure.exposure_combined_of([exposure.exposure_paper(spark, base), exposure.exposure_physical(spark, base),
                                          exposure_gas(spark, base), exposure_power(spark, base)])


def exposure_for_limits(spark: SparkSession, base: str) -> DataFrame:
    """All four feeds after the limit rules."""
    return exposure.for_limits(exposure_combined(spark, base), read_table(spark, base, "limit_parameters"))


def curve_exposure_combined(spark: SparkSession, base: str) -> DataFrame:
    """Physical, power-hedge, gas and paper exposure in the curve layout."""
    return exposure.curve_combined_of([exposure.curve_exposure_physical(spark, base), exposure_power_hedge(spark, base),
                                       curve_exposure_gas(spark, base), exposure.curve_exposure_paper(spark, base)])


def source_deltas(spark: SparkSession, base: str) -> DataFrame:
    """Every dated market-risk delta of the four feeds, in whole numbers: ``source, valuation_date,
    portfolio, start_date, end_date`` (of the grid point), ``mr_delta, run_datetime``. All runs are kept."""
    def feed(df: DataFrame, source: str, date: str, portfolio: str, start: str, end: str, delta: str) -> DataFrame:
        return df.where(F.col(date).isNotNull() & F.col("run_datetime").isNotNull()).select(
            F.lit(source).alias("source"), F.col(date).alias("valuation_date"), F.col(portfolio).alias("portfolio"),
            F.col(start).alias("start_date"), F.col(end).alias("end_date"), F.round(delta).alias("mr_delta"), "run_datetime")

    grid = ("grid_point_start_date", "grid_point_end_date")
    frames = [
        feed(risk_summary_typed(spark, base), "paper", "analysis_date", "portfolio", *grid, "mr_delta"),
        feed(gas_risk(spark, base), "gas", "analysis_date", "portfolio", *(f"{c}_long" for c in grid), "mr_delta"),
        feed(power_risk(spark, base), "power", "analysis_date", "portfolio", *grid, "mr_delta"),
        feed(read_table(spark, base, "physical_exposure"), "physical", "current_cob_date", "book", "pricing_maturity_start",
             "pricing_maturity_end", "curve_delta")]
    return frames[0].unionByName(frames[1]).unionByName(frames[2]).unionByName(frames[3])
