"""Jobs over the market-risk summary: typing the raw extract and the per-row risk columns.

Every query here reads the raw extract, types it in one projection and adds native column
expressions, so each is a single scan-and-project stage (joins only against broadcast lookups).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from desklake.functions import classify, dates
from desklake.operators import filters, limits, lookups, months, runs
from desklake.operators.aggregates import sum_by
from desklake.operators.contracts import cast_by_contract
from desklake.schemas import RISK_MEASURES, RISK_SUMMARY
from desklake.sources.tables import read_facts, read_table

KEY = ["source_file", "line_number"]


def type_risk_summary(raw: DataFrame) -> DataFrame:
    """Raw extract text to the typed risk summary: one row per raw line, names and order kept."""
    return cast_by_contract(raw, RISK_SUMMARY)


def risk_summary_typed(spark: SparkSession, base: str) -> DataFrame:
    """The typed market-risk summary over the whole raw extract."""
    return type_risk_summary(read_facts(spark, base, "risk_summary_raw"))


def append_risk_summary_typed(raw: DataFrame, typed_path: str) -> bool:
    """Append the typed rows of ``raw`` to the typed table; write nothing for an empty input.
    Returns whether anything was written."""
    if raw.isEmpty():
        return False
    type_risk_summary(raw).write.mode("append").parquet(typed_path)
    return True


def book_classify(spark: SparkSession, base: str) -> DataFrame:
    """Financial or physical book of each risk row, the matching book column and suffix flags."""
    t = risk_summary_typed(spark, base)
    kind = classify.physical_financial("portfolio")
    return t.select(
        *KEY, "portfolio", kind.alias("physical_financial"),
        classify.book_for("portfolio", kind, "Financial").alias("financial_book"),
        classify.book_for("portfolio", kind, "Physical").alias("physical_book"),
        classify.ends_with_any("portfolio", ["_PH", "- PH"]).alias("ph_flag"),
        classify.ends_with_any("portfolio", ["_BM"]).alias("bm_flag"),
        classify.any_nonzero(["delta", "gamma", "vega"]).alias("has_exposure"),
    )


def bucket_labels(spark: SparkSession, base: str) -> DataFrame:
    """Month, quarter, season and year labels of each row's bucket, from the bucket end date."""
    t = risk_summary_typed(spark, base)
    e = F.col("bucket_end_date")
    return t.select(*KEY, "bucket_end_date", dates.month_label(e).alias("bucket_month"),
                    dates.quarter_label(e).alias("bucket_quarter"), dates.season_label(e).alias("bucket_season"),
                    dates.year_label(e).alias("bucket_year"))


def month_bounds(spark: SparkSession, base: str) -> DataFrame:
    """First and last day of the month of each row's grid start date."""
    t = risk_summary_typed(spark, base)
    return t.select(*KEY, "grid_point_start_date", dates.month_start("grid_point_start_date").alias("grid_point_month"),
                    dates.month_end("grid_point_start_date").alias("grid_point_month_end"))


def liquid_window(spark: SparkSession, base: str, months_ahead: int = 36) -> DataFrame:
    """Whether each row's delivery starts inside the liquid window after its valuation month."""
    t = risk_summary_typed(spark, base)
    return t.select(*KEY, "analysis_date", "grid_point_start_date",
                    dates.liquid_window("grid_point_start_date", "analysis_date", months_ahead).alias("liquid_window"))


def trade_status(spark: SparkSession, base: str, as_of: dt.date = dt.date(2024, 6, 30)) -> DataFrame:
    """``Active`` while the row's bucket has not ended on ``as_of``."""
    t = risk_summary_typed(spark, base)
    return t.select(*KEY, "bucket_end_date", dates.active_status("bucket_end_date", as_of).alias("trade_status"))


def currency_split(spark: SparkSession, base: str) -> DataFrame:
    """EUR and GBP delta columns for currency deltas on FX risk factors."""
    t = risk_summary_typed(spark, base)
    return t.select(*KEY, "uom", "risk_factor_name",
                    classify.currency_unit("uom", "risk_factor_name").alias("delta_unit"),
                    classify.currency_delta("mr_delta", "uom", "risk_factor_name", "EUR").alias("mr_delta_eur"),
                    classify.currency_delta("mr_delta", "uom", "risk_factor_name", "GBP").alias("mr_delta_gbp"))


def drop_blank_rows(spark: SparkSession, base: str) -> DataFrame:
    """Typed risk rows without the junk lines whose measures are all missing."""
    t = filters.drop_blank_rows(risk_summary_typed(spark, base), RISK_MEASURES)
    return t.select(*KEY, "delta", "market_value")


#: Units, risk factors and business-unit prefix that put a risk row out of the limits scope.
SCOPE_EXCLUDED_UNITS = ["BBL", "GAL", "EUR", "GBP"]
SCOPE_EXCLUDED_FACTORS = ["DummyRF", "FX_EUR", "FX_GBP", "Unknown"]
SCOPE_BU_PREFIX = "LNG"


def scope_filter(spark: SparkSession, base: str) -> DataFrame:
    """In-scope risk rows: excluded units and factors dropped, business unit with the LNG prefix."""
    t = filters.scope_filter(risk_summary_typed(spark, base),
                             exclude={"uom": SCOPE_EXCLUDED_UNITS, "risk_factor_name": SCOPE_EXCLUDED_FACTORS},
                             prefixes={"business_unit": SCOPE_BU_PREFIX})
    return t.select(*KEY, "business_unit", "uom", "risk_factor_name")


def conversion_rate(spark: SparkSession, base: str, to_unit: str = "MMBtu") -> DataFrame:
    """Rate from each row's unit to ``to_unit`` and the converted delta."""
    t = risk_summary_typed(spark, base).select(*KEY, "uom", "delta")
    rates = read_table(spark, base, "unit_conversions")
    # Rows already in the target unit take rate 1 without consulting the table.
    keyed = t.withColumn("__from", F.when(F.col("uom") != to_unit, F.col("uom")))
    joined = lookups.conversion_rate(keyed, rates, "__from", to_unit, out="__table")
    rate = F.when(F.col("uom") == to_unit, F.lit(1.0)).otherwise(F.col("__table"))
    return joined.select(*KEY, "uom", "delta", rate.alias("rate"), (F.col("delta") * rate).alias("converted_delta"))


def missing_rates(spark: SparkSession, base: str, to_unit: str = "MMBtu", strict: bool = False) -> DataFrame:
    """Unit pairs the risk rows cannot be converted with; fails in strict mode when any exist."""
    rated = conversion_rate(spark, base, to_unit).withColumn("to_unit", F.lit(to_unit))
    return lookups.missing_rates(rated, "uom", "to_unit", "rate", strict=strict)


def override_lookup(spark: SparkSession, base: str) -> DataFrame:
    """Reporting curve per risk row: option mapping, then plain mapping, then ``unmapped``."""
    t = risk_summary_typed(spark, base).select(*KEY, "instrument_type", "risk_factor_name", "projection_index")
    out = lookups.override_lookup(t, read_table(spark, base, "curve_map"))
    return out.select(*KEY, "instrument_type", "risk_factor_name", "projection_index", "reporting_curve_name")


def fill_missing(spark: SparkSession, base: str) -> DataFrame:
    """Projection index filled from the risk factor; ``unmapped`` curves read ``Mapping not found``."""
    o = override_lookup(spark, base)
    o = filters.fill_from(o, "projection_index", "risk_factor_name")
    o = filters.replace_value(o, "reporting_curve_name", "unmapped", "Mapping not found")
    return o.select(*KEY, "projection_index", "reporting_curve_name")


def parameter_lookup(spark: SparkSession, base: str) -> DataFrame:
    """Hub-mirror factor in force for each row's projection index on its analysis date (1 if none)."""
    t = risk_summary_typed(spark, base).select(*KEY, "analysis_date", "projection_index")
    out = lookups.parameter_lookup(t, read_table(spark, base, "limit_parameters"), "HUB_MIRROR",
                                   "projection_index", "analysis_date")
    return out.select(*KEY, "analysis_date", "projection_index", "factor")


def latest_run_between(spark: SparkSession, base: str, lo: dt.date = dt.date(2023, 3, 1),
                       hi: dt.date = dt.date(2023, 6, 1)) -> DataFrame:
    """Latest run of each analysis date strictly inside ``(lo, hi)``."""
    t = risk_summary_typed(spark, base)
    out = runs.latest_run_between(t, "analysis_date", "run_datetime", lo, hi)
    return out.select(*KEY, "run_datetime", "analysis_date", "portfolio", "delta")


GRID_KEYS = ["analysis_date", "business_unit", "portfolio", "internal_bu", "currency_id", "instrument_type",
             "toolset", "projection_index", "uom", "risk_factor_name", "grid_point_start_date", "grid_point_end_date"]
GRID_MEASURES = ["mr_delta", "mr_gamma", "mr_vega", "mr_theta", "market_value"]


def grid_point_totals_of(typed: DataFrame) -> DataFrame:
    """Latest run per analysis date, summed per grid point and its descriptive keys."""
    latest = runs.latest_run(typed.select("run_datetime", *GRID_KEYS, *GRID_MEASURES), ["analysis_date"], "run_datetime")
    return sum_by(latest, GRID_KEYS, GRID_MEASURES)


def grid_point_totals(spark: SparkSession, base: str) -> DataFrame:
    """Greeks and market value of the latest run per grid point."""
    return grid_point_totals_of(risk_summary_typed(spark, base))


def exposure_monthly_of(totals: DataFrame) -> DataFrame:
    """Grid-point totals spread over the calendar months of their grid interval, by days."""
    out = months.prorate_by_month(totals, "grid_point_start_date", "grid_point_end_date",
                                  {m: m for m in GRID_MEASURES})
    return out.select(*GRID_KEYS, "bucket_start_date", "bucket_end_date", "days", *GRID_MEASURES)


def exposure_monthly(spark: SparkSession, base: str) -> DataFrame:
    """Monthly exposure: latest-run grid totals prorated over the months they cover."""
    return exposure_monthly_of(grid_point_totals(spark, base))


def write_exposure_monthly(spark: SparkSession, base: str, path: str) -> None:
    """Replace the monthly exposure table."""
    exposure_monthly(spark, base).write.mode("overwrite").parquet(path)


def hub_mirror(spark: SparkSession, base: str) -> DataFrame:
    """Risk rows with a mirrored, scaled copy for each hub factor in force."""
    t = risk_summary_typed(spark, base).select(*KEY, "analysis_date", "projection_index", "risk_factor_name",
                                                "delta", "mr_delta")
    return limits.hub_mirror(t, read_table(spark, base, "limit_parameters"), ["delta", "mr_delta"])


# ---- reference SQL (DuckDB, tables registered as views under their names) ------------------

_NUM = "TRY_CAST(replace({c}, ',', '') AS DOUBLE) AS {c}"

#: The typed risk summary computed independently in SQL.
RISK_SUMMARY_TYPED_SQL = f"""
SELECT try_strptime(run_datetime, '%Y-%m-%d %H:%M:%S') AS run_datetime,
       TRY_CAST(request_id AS INTEGER) AS request_id,
       CAST(try_strptime(analysis_date, '%Y-%m-%d') AS DATE) AS analysis_date,
       request_type, business_unit, portfolio, internal_bu, currency_id, instrument_type, toolset,
       external_portfolio, projection_index, uom,
       TRY_CAST(grid_point_id AS INTEGER) AS grid_point_id, grid_point_name,
       CAST(try_strptime(grid_point_start_date, '%Y-%m-%d') AS DATE) AS grid_point_start_date,
       CAST(try_strptime(grid_point_end_date, '%Y-%m-%d') AS DATE) AS grid_point_end_date,
       {", ".join(_NUM.format(c=c) for c in ["delta", "gamma", "vega", "theta"])},
       risk_factor_name, risk_factor_ccy, risk_factor_uom,
       {", ".join(_NUM.format(c=c) for c in ["mr_delta", "mr_gamma", "mr_vega", "mr_theta", "market_value"])},
       bucket_name, TRY_CAST(bucket_id AS INTEGER) AS bucket_id, TRY_CAST(bucket_order AS INTEGER) AS bucket_order,
       CAST(try_strptime(bucket_start_date, '%Y-%m-%d') AS DATE) AS bucket_start_date,
       CAST(try_strptime(bucket_end_date, '%Y-%m-%d') AS DATE) AS bucket_end_date,
       extract_type, type, source_file, line_number
FROM risk_summary_raw
"""


def _over_typed(select: str) -> str:
    return f"WITH t AS ({RISK_SUMMARY_TYPED_SQL})\n{select}"


BOOK_CLASSIFY_SQL = _over_typed("""
SELECT source_file, line_number, portfolio,
       CASE WHEN portfolio LIKE '%FIN%' THEN 'Financial' WHEN portfolio LIKE '%PHYS%' THEN 'Physical' END AS physical_financial,
       CASE WHEN portfolio LIKE '%FIN%' THEN portfolio END AS financial_book,
       CASE WHEN portfolio NOT LIKE '%FIN%' AND portfolio LIKE '%PHYS%' THEN portfolio END AS physical_book,
       coalesce(suffix(portfolio, '_PH') OR suffix(portfolio, '- PH'), false) AS ph_flag,
       coalesce(suffix(portfolio, '_BM'), false) AS bm_flag,
       coalesce(delta <> 0, false) OR coalesce(gamma <> 0, false) OR coalesce(vega <> 0, false) AS has_exposure
FROM t""")

_SEASON = ("CASE WHEN {d} IS NULL THEN NULL WHEN month({d}) BETWEEN 4 AND 9 THEN year({d}) || ' S' "
           "WHEN month({d}) >= 10 THEN year({d}) || ' W' ELSE (year({d}) - 1) || ' W' END")

BUCKET_LABELS_SQL = _over_typed(f"""
SELECT source_file, line_number, bucket_end_date, strftime(bucket_end_date, '%b-%Y') AS bucket_month,
       year(bucket_end_date) || ' Q' || quarter(bucket_end_date) AS bucket_quarter,
       {_SEASON.format(d="bucket_end_date")} AS bucket_season,
       CAST(year(bucket_end_date) AS VARCHAR) AS bucket_year
FROM t""")

MONTH_BOUNDS_SQL = _over_typed("""
SELECT source_file, line_number, grid_point_start_date,
       CAST(date_trunc('month', grid_point_start_date) AS DATE) AS grid_point_month,
       last_day(grid_point_start_date) AS grid_point_month_end
FROM t""")

LIQUID_WINDOW_SQL = _over_typed("""
SELECT source_file, line_number, analysis_date, grid_point_start_date,
       CASE WHEN grid_point_start_date <= last_day(CAST(date_trunc('month', analysis_date) + INTERVAL 36 MONTH AS DATE))
            THEN 'Liquid Window' ELSE 'Outside Liquid Window' END AS liquid_window
FROM t""")

TRADE_STATUS_SQL = _over_typed("""
SELECT source_file, line_number, bucket_end_date,
       CASE WHEN bucket_end_date >= DATE '2024-06-30' THEN 'Active' END AS trade_status
FROM t""")

CURRENCY_SPLIT_SQL = _over_typed("""
SELECT source_file, line_number, uom, risk_factor_name,
       CASE WHEN uom = 'Currency' AND risk_factor_name = 'FX_EUR' THEN 'EUR'
            WHEN uom = 'Currency' AND risk_factor_name = 'FX_GBP' THEN 'GBP' ELSE uom END AS delta_unit,
       CASE WHEN uom = 'Currency' AND risk_factor_name = 'FX_EUR' THEN mr_delta ELSE 0.0 END AS mr_delta_eur,
       CASE WHEN uom = 'Currency' AND risk_factor_name = 'FX_GBP' THEN mr_delta ELSE 0.0 END AS mr_delta_gbp
FROM t""")

DROP_BLANK_ROWS_SQL = _over_typed("""
SELECT source_file, line_number, delta, market_value FROM t
WHERE NOT (delta IS NULL AND gamma IS NULL AND vega IS NULL AND theta IS NULL AND mr_delta IS NULL
           AND mr_gamma IS NULL AND mr_vega IS NULL AND mr_theta IS NULL AND market_value IS NULL)""")

SCOPE_FILTER_SQL = _over_typed("""
SELECT source_file, line_number, business_unit, uom, risk_factor_name FROM t
WHERE uom NOT IN ('BBL', 'GAL', 'EUR', 'GBP')
  AND risk_factor_name NOT IN ('DummyRF', 'FX_EUR', 'FX_GBP', 'Unknown')
  AND starts_with(business_unit, 'LNG')""")

CONVERSION_RATE_SQL = _over_typed("""
, r AS (
  SELECT t.source_file, t.line_number, t.uom, t.delta,
         CASE WHEN t.uom = 'MMBtu' THEN 1.0 ELSE u.conversion END AS rate
  FROM t LEFT JOIN unit_conversions u ON t.uom <> 'MMBtu' AND u.from_unit = t.uom AND u.to_unit = 'MMBtu')
SELECT source_file, line_number, uom, delta, rate, delta * rate AS converted_delta FROM r""").replace(")\n, r AS", "), r AS")

MISSING_RATES_SQL = CONVERSION_RATE_SQL.replace(
    "SELECT source_file, line_number, uom, delta, rate, delta * rate AS converted_delta FROM r",
    "SELECT DISTINCT uom AS from_unit, 'MMBtu' AS to_unit FROM r WHERE rate IS NULL")

OVERRIDE_LOOKUP_SQL = _over_typed("""
, o AS (
  SELECT t.source_file, t.line_number, t.instrument_type, t.risk_factor_name, t.projection_index,
         opt.reporting_curve_name AS opt_name, pl.reporting_curve_name AS plain_name
  FROM t
  LEFT JOIN curve_map opt ON opt.instrument_type IS NOT NULL AND opt.instrument_type = t.instrument_type
                         AND opt.source_curve_name = t.risk_factor_name
  LEFT JOIN curve_map pl ON pl.instrument_type IS NULL
                        AND pl.source_curve_name = coalesce(t.projection_index, t.risk_factor_name))
SELECT source_file, line_number, instrument_type, risk_factor_name, projection_index,
       coalesce(nullif(opt_name, ''), plain_name, 'unmapped') AS reporting_curve_name FROM o""").replace(")\n, o AS", "), o AS")

FILL_MISSING_SQL = OVERRIDE_LOOKUP_SQL.replace(
    """SELECT source_file, line_number, instrument_type, risk_factor_name, projection_index,
       coalesce(nullif(opt_name, ''), plain_name, 'unmapped') AS reporting_curve_name FROM o""",
    """SELECT source_file, line_number, coalesce(projection_index, risk_factor_name) AS projection_index,
       CASE WHEN coalesce(nullif(opt_name, ''), plain_name, 'unmapped') = 'unmapped' THEN 'Mapping not found'
            ELSE coalesce(nullif(opt_name, ''), plain_name) END AS reporting_curve_name FROM o""")

PARAMETER_LOOKUP_SQL = _over_typed("""
SELECT t.source_file, t.line_number, t.analysis_date, t.projection_index, coalesce(p.value, 1.0) AS factor
FROM t LEFT JOIN limit_parameters p
  ON p.parameter_type = 'HUB_MIRROR' AND p.name = t.projection_index
 AND (p.start_date IS NULL OR p.start_date <= t.analysis_date)
 AND (p.end_date IS NULL OR t.analysis_date <= p.end_date)""")

LATEST_RUN_BETWEEN_SQL = _over_typed("""
SELECT source_file, line_number, run_datetime, analysis_date, portfolio, delta FROM t
WHERE analysis_date > DATE '2023-03-01' AND analysis_date < DATE '2023-06-01'
QUALIFY run_datetime = max(run_datetime) OVER (PARTITION BY analysis_date)""")

_GRID_KEY_LIST = ", ".join(GRID_KEYS)

GRID_POINT_TOTALS_SQL = _over_typed(f"""
, l AS (SELECT * FROM t QUALIFY run_datetime = max(run_datetime) OVER (PARTITION BY analysis_date))
SELECT {_GRID_KEY_LIST}, sum(mr_delta) AS mr_delta, sum(mr_gamma) AS mr_gamma, sum(mr_vega) AS mr_vega,
       sum(mr_theta) AS mr_theta, sum(market_value) AS market_value
FROM l GROUP BY ALL""").replace(")\n, l AS", "), l AS")

EXPOSURE_MONTHLY_SQL = f"""
WITH g AS ({GRID_POINT_TOTALS_SQL}),
m AS (
  SELECT g.*, CAST(ms AS DATE) AS month_start
  FROM g, unnest(generate_series(date_trunc('month', grid_point_start_date), date_trunc('month', grid_point_end_date),
                                 INTERVAL 1 MONTH)) AS u(ms)
  WHERE grid_point_start_date IS NOT NULL AND grid_point_end_date IS NOT NULL
    AND grid_point_start_date <= grid_point_end_date),
d AS (
  SELECT *, CAST(least(grid_point_end_date, last_day(month_start)) - greatest(grid_point_start_date, month_start) + 1 AS INTEGER) AS days,
         grid_point_end_date - grid_point_start_date + 1 AS total_days
  FROM m)
SELECT {_GRID_KEY_LIST}, month_start AS bucket_start_date, last_day(month_start) AS bucket_end_date, days,
       round(days * (mr_delta / total_days), 6) AS mr_delta, round(days * (mr_gamma / total_days), 6) AS mr_gamma,
       round(days * (mr_vega / total_days), 6) AS mr_vega, round(days * (mr_theta / total_days), 6) AS mr_theta,
       round(days * (market_value / total_days), 6) AS market_value
FROM d"""

HUB_MIRROR_SQL = _over_typed("""
SELECT source_file, line_number, analysis_date, projection_index, risk_factor_name, delta, mr_delta FROM t
UNION ALL
SELECT t.source_file, t.line_number, t.analysis_date, t.projection_index, 'HUB_MIRROR', t.delta * p.value, t.mr_delta * p.value
FROM t JOIN limit_parameters p
  ON p.parameter_type = 'HUB_MIRROR' AND p.name = t.projection_index
 AND (p.start_date IS NULL OR p.start_date <= t.analysis_date)
 AND (p.end_date IS NULL OR t.analysis_date <= p.end_date)""")
