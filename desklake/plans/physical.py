"""Jobs over physical cargo exposure: calendar labels, month proration, lookups and unit rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from desklake.functions import dates, quality
from desklake.operators import lookups, months, runs
from desklake.operators.aggregates import conversion_matrix as pivot_rates
from desklake.operators.aggregates import global_freshness as newest_stamp
from desklake.sources.tables import read_table

ID = ["trade_id", "run_datetime"]


def physical(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "physical_exposure")


def quarter_label(spark: SparkSession, base: str) -> DataFrame:
    """Calendar quarter label of each pricing period start, e.g. ``2019 Q3``."""
    p = physical(spark, base)
    return p.select(*ID, "pricing_maturity_start", dates.quarter_label("pricing_maturity_start").alias("quarter_label"))


def season_label(spark: SparkSession, base: str) -> DataFrame:
    """Gas season label of each pricing period end."""
    p = physical(spark, base)
    return p.select(*ID, "pricing_maturity_end", dates.season_label("pricing_maturity_end").alias("season_label"))


def weekday_count(spark: SparkSession, base: str) -> DataFrame:
    """Monday-to-Friday days in each pricing period, inclusive."""
    p = physical(spark, base)
    return p.select(*ID, "pricing_maturity_start", "pricing_maturity_end",
                    dates.weekday_count("pricing_maturity_start", "pricing_maturity_end").alias("weekdays"))


def split_by_month(spark: SparkSession, base: str) -> DataFrame:
    """One row per calendar month of each pricing period, with clipped dates and day counts."""
    p = physical(spark, base).select(*ID, "pricing_maturity_start", "pricing_maturity_end")
    out = months.split_by_month(p, "pricing_maturity_start", "pricing_maturity_end")
    return out.select(*ID, "pricing_maturity_start", "pricing_maturity_end", "month_start", "month_end", "days")


def prorate_by_month(spark: SparkSession, base: str) -> DataFrame:
    """Each exposure delta spread over the months of its pricing period in proportion to days."""
    p = physical(spark, base).select(*ID, "pricing_maturity_start", "pricing_maturity_end", "curve_delta")
    out = months.prorate_by_month(p, "pricing_maturity_start", "pricing_maturity_end", {"monthly_delta": "curve_delta"})
    return out.select(*ID, "pricing_maturity_start", "bucket_start_date", "bucket_end_date", "days", "monthly_delta")


def distinct_keys(spark: SparkSession, base: str) -> DataFrame:
    """Distinct (valuation date, book) pairs the exposure batch touches."""
    return runs.distinct_keys(physical(spark, base), ["current_cob_date", "book"])


def plain_curves(curves: DataFrame) -> DataFrame:
    return curves.where(F.col("instrument_type").isNull())


def equi_lookup(spark: SparkSession, base: str) -> DataFrame:
    """Curve name, reporting curve and limits group by source curve, validity dates ignored."""
    p = physical(spark, base).select("trade_id", "run_datetime", "current_cob_date", "curve_name", "curve_delta")
    out = lookups.equi_lookup(p, plain_curves(read_table(spark, base, "curve_map")), "curve_name", "source_curve_name",
                              {"mapped_curve_name": "curve_name", "reporting_curve_name": "reporting_curve_name",
                               "limits_group": "limits_group"})
    return out.select("trade_id", "run_datetime", "current_cob_date", "curve_name", "curve_delta",
                      "mapped_curve_name", "reporting_curve_name", "limits_group")


def scalar_rate(spark: SparkSession, base: str) -> DataFrame:
    """Every exposure row with the single MWh-to-Therms and MWh-to-MMBtu factors applied."""
    p = physical(spark, base).select("trade_id", "run_datetime", "current_cob_date", "curve_delta")
    out = lookups.apply_scalar_rates(p, read_table(spark, base, "unit_conversions"), [("MWh", "Therms"), ("MWh", "MMBtu")])
    return out.select("trade_id", "run_datetime", "current_cob_date", "curve_delta",
                      (F.col("curve_delta") * F.col("rate_MWh_Therms")).alias("delta_therms"),
                      (F.col("curve_delta") * F.col("rate_MWh_MMBtu")).alias("delta_mmbtu"))


REFERENCE_TABLES = ["curve_map", "unit_conversions", "portfolio_attributes", "counterparties"]


def global_freshness(spark: SparkSession, base: str) -> DataFrame:
    """Every exposure row stamped with the newest update time across the lookup tables used."""
    newest = newest_stamp([read_table(spark, base, t) for t in REFERENCE_TABLES])
    p = physical(spark, base).select("trade_id", "run_datetime", "current_cob_date")
    return p.withColumn("refdata_datetime", newest.scalar())


def per_lookup_status(spark: SparkSession, base: str) -> DataFrame:
    """One status column per dated lookup of physical exposure: ERROR when it found no valid row."""
    p = physical(spark, base).select("trade_id", "run_datetime", "current_cob_date", "book", "counterparty")
    p = lookups.effective_lookup(p, read_table(spark, base, "portfolio_attributes"), "book", "portfolio",
                                 "current_cob_date", {"__book_start": "start_date"})
    p = lookups.effective_lookup(p, read_table(spark, base, "counterparties"), "counterparty", "short_name",
                                 "current_cob_date", {"__cp_start": "start_date"})
    return p.select("trade_id", "run_datetime", "book", "counterparty",
                    quality.missing_match_status("__book_start").alias("book_status"),
                    quality.missing_match_status("__cp_start").alias("counterparty_status"))


#: Target units of the conversion matrix.
MATRIX_TARGETS = ["MWh", "MMBtu", "Therms", "BBL"]


def conversion_matrix(spark: SparkSession, base: str) -> DataFrame:
    """The unit-conversion table pivoted: one row per source unit, one rate column per target."""
    return pivot_rates(read_table(spark, base, "unit_conversions"), MATRIX_TARGETS)


#: Units reported as they are, at rate 1.
UNCONVERTED_UNITS = ["day", "Percentage", "EUR", "GBP", "USD"]
#: Mass units converted to barrels when an oil factor exists.
MASS_UNITS = ["MT", "Tonnes"]


def unit_rules_of(facts: DataFrame, rates: DataFrame, unit_col: str = "curve_delta_uom",
                  curve_col: str = "curve_name", target: str = "MMBtu", barrel_curve: str = "JLC") -> DataFrame:
    """Reporting unit and rate by six ordered rules (first match wins):

    1. day, Percentage, EUR, GBP, USD: unchanged at rate 1;
    2. the barrel-quoted curve: BBL at rate 1;
    3. MT or Tonnes with a tonnes-to-barrels factor: BBL at that factor;
    4. MT or Tonnes without one: unchanged at rate 1;
    5. a table rate to the target unit exists: the target at that rate;
    6. otherwise unchanged at rate 1.
    """
    x = lookups.equi_lookup(facts, rates, unit_col, "from_unit", {"__oil": "conversion"},
                            ref_filter=(F.col("to_unit") == "BBL") & F.col("from_unit").isin(MASS_UNITS))
    x = lookups.equi_lookup(x, rates, unit_col, "from_unit", {"__rate": "conversion"},
                            ref_filter=(F.col("to_unit") == target) & ~F.col("from_unit").isin(MASS_UNITS))
    u = F.col(unit_col)
    rule = (F.when(u.isin(UNCONVERTED_UNITS), F.struct(u.alias("uom"), F.lit(1.0).alias("rate")))
            .when(F.col(curve_col) == barrel_curve, F.struct(F.lit("BBL").alias("uom"), F.lit(1.0).alias("rate")))
            .when(u.isin(MASS_UNITS) & F.col("__oil").isNotNull(), F.struct(F.lit("BBL").alias("uom"), F.col("__oil").alias("rate")))
            .when(u.isin(MASS_UNITS), F.struct(u.alias("uom"), F.lit(1.0).alias("rate")))
            .when(F.col("__rate").isNotNull(), F.struct(F.lit(target).alias("uom"), F.col("__rate").alias("rate")))
            .otherwise(F.struct(u.alias("uom"), F.lit(1.0).alias("rate"))))
    return (x.withColumn("__rule", rule)
            .withColumn("conformed_uom", F.col("__rule.uom")).withColumn("conversion_rate", F.col("__rule.rate"))
            .drop("__rule", "__oil", "__rate"))


def unit_rules(spark: SparkSession, base: str) -> DataFrame:
    """Reporting unit, rate and converted delta of each physical exposure row."""
    p = physical(spark, base).select("trade_id", "run_datetime", "curve_name", "curve_delta", "curve_delta_uom")
    out = unit_rules_of(p, read_table(spark, base, "unit_conversions"))
    return out.withColumn("conformed_delta", F.col("curve_delta") * F.col("conversion_rate"))


# ---- reference SQL (DuckDB, tables registered as views under their names) ------------------

QUARTER_LABEL_SQL = """
SELECT trade_id, run_datetime, pricing_maturity_start,
       year(pricing_maturity_start) || ' Q' || quarter(pricing_maturity_start) AS quarter_label
FROM physical_exposure"""

SEASON_LABEL_SQL = """
SELECT trade_id, run_datetime, pricing_maturity_end,
       CASE WHEN pricing_maturity_end IS NULL THEN NULL
            WHEN month(pricing_maturity_end) BETWEEN 4 AND 9 THEN year(pricing_maturity_end) || ' S'
            WHEN month(pricing_maturity_end) >= 10 THEN year(pricing_maturity_end) || ' W'
            ELSE (year(pricing_maturity_end) - 1) || ' W' END AS season_label
FROM physical_exposure"""

#: Weekdays counted by brute force, one generated day at a time.
WEEKDAY_COUNT_SQL = """
SELECT trade_id, run_datetime, pricing_maturity_start, pricing_maturity_end,
       CASE WHEN pricing_maturity_start IS NULL OR pricing_maturity_end IS NULL THEN NULL
            WHEN pricing_maturity_end < pricing_maturity_start THEN 0
            ELSE CAST((SELECT count(*) FROM range(pricing_maturity_start, pricing_maturity_end + INTERVAL 1 DAY, INTERVAL 1 DAY) r(d)
                       WHERE isodow(d) <= 5) AS INTEGER) END AS weekdays
FROM physical_exposure"""

_MONTHS = """
WITH m AS (
  SELECT p.*, CAST(ms AS DATE) AS m0
  FROM physical_exposure p, unnest(generate_series(date_trunc('month', pricing_maturity_start),
                                                   date_trunc('month', pricing_maturity_end), INTERVAL 1 MONTH)) AS u(ms)
  WHERE pricing_maturity_start IS NOT NULL AND pricing_maturity_end IS NOT NULL
    AND pricing_maturity_start <= pricing_maturity_end)"""

SPLIT_BY_MONTH_SQL = _MONTHS + """
SELECT trade_id, run_datetime, pricing_maturity_start, pricing_maturity_end,
       greatest(pricing_maturity_start, m0) AS month_start, least(pricing_maturity_end, last_day(m0)) AS month_end,
       CAST(least(pricing_maturity_end, last_day(m0)) - greatest(pricing_maturity_start, m0) + 1 AS INTEGER) AS days
FROM m"""

PRORATE_BY_MONTH_SQL = _MONTHS + """
SELECT trade_id, run_datetime, pricing_maturity_start, m0 AS bucket_start_date, last_day(m0) AS bucket_end_date,
       CAST(least(pricing_maturity_end, last_day(m0)) - greatest(pricing_maturity_start, m0) + 1 AS INTEGER) AS days,
       round((least(pricing_maturity_end, last_day(m0)) - greatest(pricing_maturity_start, m0) + 1)
             * (curve_delta / (pricing_maturity_end - pricing_maturity_start + 1)), 6) AS monthly_delta
FROM m"""

DISTINCT_KEYS_SQL = "SELECT DISTINCT current_cob_date, book FROM physical_exposure"

EQUI_LOOKUP_SQL = """
SELECT p.trade_id, p.run_datetime, p.current_cob_date, p.curve_name, p.curve_delta,
       c.curve_name AS mapped_curve_name, c.reporting_curve_name, c.limits_group
FROM physical_exposure p LEFT JOIN curve_map c ON c.instrument_type IS NULL AND c.source_curve_name = p.curve_name"""

SCALAR_RATE_SQL = """
SELECT trade_id, run_datetime, current_cob_date, curve_delta,
       curve_delta * (SELECT max(conversion) FROM unit_conversions WHERE from_unit = 'MWh' AND to_unit = 'Therms') AS delta_therms,
       curve_delta * (SELECT max(conversion) FROM unit_conversions WHERE from_unit = 'MWh' AND to_unit = 'MMBtu') AS delta_mmbtu
FROM physical_exposure"""

GLOBAL_FRESHNESS_SQL = """
SELECT trade_id, run_datetime, current_cob_date,
       (SELECT max(ts) FROM (SELECT last_updated_timestamp AS ts FROM curve_map
                             UNION ALL SELECT last_updated_timestamp FROM unit_conversions
                             UNION ALL SELECT last_updated_timestamp FROM portfolio_attributes
                             UNION ALL SELECT last_updated_timestamp FROM counterparties)) AS refdata_datetime
FROM physical_exposure"""

PER_LOOKUP_STATUS_SQL = """
SELECT p.trade_id, p.run_datetime, p.book, p.counterparty,
       CASE WHEN a.start_date IS NULL THEN 'ERROR' ELSE 'OK' END AS book_status,
       CASE WHEN c.start_date IS NULL THEN 'ERROR' ELSE 'OK' END AS counterparty_status
FROM physical_exposure p
LEFT JOIN portfolio_attributes a ON a.portfolio = p.book AND p.current_cob_date IS NOT NULL
     AND (a.start_date IS NULL OR a.start_date <= p.current_cob_date) AND (a.end_date IS NULL OR p.current_cob_date <= a.end_date)
LEFT JOIN counterparties c ON c.short_name = p.counterparty AND p.current_cob_date IS NOT NULL
     AND (c.start_date IS NULL OR c.start_date <= p.current_cob_date) AND (c.end_date IS NULL OR p.current_cob_date <= c.end_date)"""

CONVERSION_MATRIX_SQL = """
SELECT from_unit,
       sum(conversion) FILTER (WHERE to_unit = 'MWh') AS "MWh",
       sum(conversion) FILTER (WHERE to_unit = 'MMBtu') AS "MMBtu",
       sum(conversion) FILTER (WHERE to_unit = 'Therms') AS "Therms",
       sum(conversion) FILTER (WHERE to_unit = 'BBL') AS "BBL"
FROM unit_conversions GROUP BY from_unit"""
