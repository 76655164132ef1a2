"""Published P&L and risk feeds over the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from desklake.operators import runs
from desklake.operators.contracts import apply_contract
from desklake.plans import desk_exposure, feeds, pnl_feeds
from desklake.plans.risk import risk_summary_typed
from desklake.sources.tables import read_table

#: Returns in a volatility, and trading days in a year.
RETURNS, TRADING_DAYS = 20, 252
EMISSIONS_FACTOR = "EMISSIONS"


def _publish(spark: SparkSession, base: str, spec: pnl_feeds.FeedSpec, typed: DataFrame) -> DataFrame:
    return pnl_feeds.publish_feed(typed, spec, read_table(spark, base, "portfolio_attributes") if spec.desk_key else None)


def pnl_detail(spark: SparkSession, base: str) -> DataFrame:
    """Life-to-date, previous and daily P&L of each deal leg, in deal and portfolio currency."""
    return _publish(spark, base, pnl_feeds.PNL_DETAIL, read_table(spark, base, "deal_leg_pnl"))


def pnl_detail_mtd(spark: SparkSession, base: str) -> DataFrame:
    """Month-to-date P&L of each deal leg."""
    return _publish(spark, base, pnl_feeds.PNL_DETAIL_MTD, read_table(spark, base, "deal_leg_pnl"))


def pnl_detail_ytd(spark: SparkSession, base: str) -> DataFrame:
    """Year-to-date P&L of each deal leg."""
    return _publish(spark, base, pnl_feeds.PNL_DETAIL_YTD, read_table(spark, base, "deal_leg_pnl"))


def legs_by_instrument(legs: DataFrame) -> DataFrame:
    """Deal-leg P&L summed per run, portfolio, instrument and currency pair; NULL measures add nothing."""
    keys = ["run_datetime", "reval_date", "portfolio", "instrument_type", "currency_id", "base_currency"]
    return legs.groupBy(*keys).agg(*[F.sum(c).alias(c) for _, c in pnl_feeds.leg_measures(["dtd", "mtd", "ytd", "ltd"])])


def pnl_by_instrument(spark: SparkSession, base: str) -> DataFrame:
    """P&L by portfolio and instrument: four periods, three kinds, two currencies."""
    latest = runs.latest_run(read_table(spark, base, "deal_leg_pnl"), ["reval_date"], "run_datetime")
    return apply_contract(legs_by_instrument(latest), pnl_feeds.PNL_BY_INSTRUMENT.contract)


def pnl_adjustments(spark: SparkSession, base: str) -> DataFrame:
    """Manual P&L adjustments per portfolio, in portfolio currency and in USD."""
    periods, currencies = {"daily": "dtd", "monthly": "mtd", "yearly": "ytd"}, {"pfolio_ccy": "pf_ccy", "adj_ccy": "usd"}
    typed = read_table(spark, base, "pnl_portfolio").select(
        "run_datetime", "reval_date", "portfolio", F.lit("manual adjustment").alias("adj_desc"),
        F.col("portfolio_ccy").alias("pfolio_ccy"), F.lit("USD").alias("adj_ccy"), F.lit(None).cast("long").alias("deal_number"),
        F.col("reval_date").alias("effective_date"), F.lit(None).cast("date").alias("end_date"),
        *[F.col(f"{p}_adj_{c}").alias(f"{period}_adj_value_{ccy}") for period, p in periods.items() for ccy, c in currencies.items()])
    return _publish(spark, base, pnl_feeds.PNL_ADJUSTMENTS, typed)


def price_impact(cargo: DataFrame) -> DataFrame:
    """P&L that the day's price change brought on the delta held before it, per book, curve and month.

    ``cargo`` holds one run per valuation date. The day before is the last date that has the same book,
    curve, month and units; the first date of each has NULL. Cargo exposure carries no gamma.
    """
    point = ["book", "curve_name", "pricing_maturity_period", "curve_delta_uom", "price_uom"]
    daily = cargo.groupBy("run_datetime", "current_cob_date", *point).agg(
        F.sum("curve_delta").alias("held"), F.avg("price").alias("price"),
        F.min("pricing_maturity_start").alias("grid_start"), F.max("pricing_maturity_end").alias("grid_end"))
    before = Window.partitionBy(*point).orderBy("current_cob_date")
    moved = daily.withColumns({"price_move": F.col("price") - F.lag("price").over(before), "held": F.lag("held").over(before)})
    return moved.select("run_datetime", F.col("current_cob_date").alias("reval_date"), F.col("book").alias("portfolio"),
                        F.col("curve_name").alias("index_name"), F.col("pricing_maturity_period").alias("grid_point_name"),
                        "grid_start", "grid_end", (F.col("held") * F.col("price_move")).alias("delta_pnl"),
                        F.lit(None).cast("double").alias("gamma_pnl"), "price_move")


def pnl_explain_grid(spark: SparkSession, base: str) -> DataFrame:
    """Delta P&L of physical cargoes per curve and month, with desk attributes and status."""
    cargo = runs.latest_run(read_table(spark, base, "physical_exposure"), ["current_cob_date"], "run_datetime")
    return _publish(spark, base, pnl_feeds.PNL_EXPLAIN_GRID, price_impact(cargo))


def with_variance(impacts: DataFrame) -> DataFrame:
    """The sum of all impacts (NULL adds nothing) and what it leaves of the day's P&L unexplained."""
    explained = sum((F.coalesce(c, F.lit(0.0)) for c in pnl_feeds.IMPACTS.values()), F.lit(0.0))
    return impacts.withColumn("explained_pnl", explained).withColumn("unexplained_pnl", F.col("dtd_total") - F.col("explained_pnl"))


def pnl_explain_instrument(spark: SparkSession, base: str) -> DataFrame:
    """The day's P&L per portfolio and instrument by cause, with the part no cause explains."""
    return _publish(spark, base, pnl_feeds.PNL_EXPLAIN_INSTRUMENT, with_variance(read_table(spark, base, "pnl_explain_by_instrument")))


def risk_detail(spark: SparkSession, base: str) -> DataFrame:
    """Greeks per deal and grid point of the gas and the power desk, each from its own latest runs."""
    gas, power = (_publish(spark, base, pnl_feeds.RISK_DETAIL, risk(spark, base))
                  for risk in [desk_exposure.gas_risk, desk_exposure.power_risk])
    return gas.unionByName(power)


def risk_detail_emissions(spark: SparkSession, base: str) -> DataFrame:
    """Greeks of emissions positions per portfolio and grid point."""
    emissions = risk_summary_typed(spark, base).where(F.col("risk_factor_name") == EMISSIONS_FACTOR)
    return _publish(spark, base, pnl_feeds.RISK_DETAIL_EMISSIONS, emissions)


def price_volatility(curves: DataFrame) -> DataFrame:
    """Yearly volatility in per cent: the deviation of the last ``RETURNS`` daily log returns.

    Repeated prices of one grid point and date are averaged. Prices that aren't positive have no return,
    and fewer than two returns no volatility.
    """
    point = ["source_index_name", "gridpoint_date", "gridpoint_name", "bucket_month", "base_currency"]
    daily = curves.groupBy("run_datetime", "valuation_date", *point).agg(F.avg("price").alias("price"))
    by_date = Window.partitionBy(*point).orderBy("valuation_date")
    last = F.lag("price").over(by_date)
    returns = daily.withColumn("change", F.when((F.col("price") > 0) & (last > 0), F.ln(F.col("price") / last)))
    deviation = F.stddev_samp("change").over(by_date.rowsBetween(1 - RETURNS, 0))
    return returns.select("run_datetime", "valuation_date", F.col("source_index_name").alias("index_name"), "gridpoint_date",
                          "gridpoint_name", F.col("bucket_month").alias("pillar"),
                          (deviation * 100 * F.sqrt(F.lit(TRADING_DAYS))).alias("volatility"), F.lit("%").alias("unit"),
                          F.col("base_currency").alias("currency"))


def volatilities(spark: SparkSession, base: str) -> DataFrame:
    """Volatility of forward prices per curve and grid date."""
    return _publish(spark, base, pnl_feeds.VOLATILITIES, price_volatility(feeds.forward_curves(spark, base)))
