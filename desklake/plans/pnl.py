"""P&L jobs: the portfolio feed's transform, approval and movers dashboards, deal-level P&L.

Flow for portfolio P&L: rebuild or daily window -> latest run per date -> rename -> dated desk
lookup with a row status -> rounding; the dashboards aggregate that per bench (and portfolio) and
keep benches allowed on the day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from desklake.functions import quality
from desklake.functions.numbers import round_columns, round_columns_to_long
from desklake.operators import filters, lookups, runs
from desklake.operators.aggregates import sum_as_zero
from desklake.schemas import PNL_MEASURES
from desklake.sources.tables import read_table

DESK_ATTRIBUTES = ["bench", "team", "strategy", "trader"]

#: Rebuild window of the portfolio P&L transform.
REBUILD_START = dt.date(2023, 1, 2)
#: Dashboards only show valuation dates after this day.
DASHBOARD_AFTER = dt.date(2019, 12, 31)
#: A portfolio is a mover when its day's USD P&L is outside plus or minus this amount.
MOVER_THRESHOLD = 50_000.0


def pnl_by_portfolio_of(pnl: DataFrame, attributes: DataFrame, lo: dt.date | None = REBUILD_START,
                        hi: dt.date | None = None) -> DataFrame:
    """Transform typed portfolio P&L: window, latest run per date, desk attributes with status,
    all 18 measures rounded to whole numbers (still double)."""
    if lo is not None:
        hi = hi or runs.window_bounds(None, rebuild=True, flush_start=lo)[1]
        pnl = pnl.where(F.col("reval_date").between(F.lit(lo), F.lit(hi)))
    latest = runs.latest_run(pnl, ["reval_date"], "run_datetime").withColumnRenamed("reval_date", "valuation_date")
    enriched = lookups.effective_lookup_status(latest, attributes, "portfolio", "portfolio", "valuation_date",
                                               {c: c for c in DESK_ATTRIBUTES}, "portfolio_attributes")
    enriched = enriched.drop("portfolio_attributes_refdata_datetime")
    return round_columns(enriched, PNL_MEASURES)


def pnl_by_portfolio(spark: SparkSession, base: str) -> DataFrame:
    """Portfolio P&L of the rebuild window with desk attributes, status and rounded measures."""
    out = pnl_by_portfolio_of(read_table(spark, base, "pnl_portfolio"), read_table(spark, base, "portfolio_attributes"))
    return out.select("run_datetime", "valuation_date", "portfolio", "portfolio_ccy", "dtd_pf_ccy", "dtd_usd",
                      "dtd_usd_and_adj", "mtd_usd_and_adj", "ytd_usd_and_adj", *DESK_ATTRIBUTES,
                      "data_status", "data_status_description")


_DASHBOARD_SUMS = {"ytd_usd": "ytd_usd_and_adj", "dtd_usd": "dtd_usd_and_adj", "mtd_usd": "mtd_usd_and_adj"}


def _dashboard_base(transformed: DataFrame) -> DataFrame:
    return transformed.where(F.col("bench").isNotNull() & (F.col("valuation_date") > F.lit(DASHBOARD_AFTER)))


def bench_approvals_of(transformed: DataFrame, allowed: DataFrame) -> DataFrame:
    """Per day and bench, the rounded sums of adjusted USD P&L, for benches allowed that day,
    with the sign-off fields a controller fills in later."""
    sums = sum_as_zero(_dashboard_base(transformed), ["valuation_date", "bench"], _DASHBOARD_SUMS)
    kept = lookups.allow_list(sums, allowed, "bench", "bench", "valuation_date")
    return kept.select(
        "valuation_date", "bench", "ytd_usd", "dtd_usd", "mtd_usd",
        F.lit(False).alias("trader_signed_off"), F.lit(False).alias("controller_signed_off"),
        F.lit("").alias("trader_comment"), F.lit("").alias("controller_comment"),
        F.concat(F.col("bench"), F.lit(" "), F.date_format("valuation_date", "yyyy-MM-dd")).alias("report_key"),
        F.lit(quality.OK).alias("data_status"))


def pnl_bench_approvals(spark: SparkSession, base: str) -> DataFrame:
    """Each allowed bench's adjusted USD P&L per day from the latest runs, for sign-off."""
    transformed = pnl_by_portfolio_of(read_table(spark, base, "pnl_portfolio"),
                                      read_table(spark, base, "portfolio_attributes"))
    return bench_approvals_of(transformed, read_table(spark, base, "bench_allow"))


def portfolio_movers_of(transformed: DataFrame, allowed: DataFrame, threshold: float = MOVER_THRESHOLD) -> DataFrame:
    """Per day, bench and portfolio, the rounded sums, kept when the day's P&L moved past the threshold."""
    sums = sum_as_zero(_dashboard_base(transformed), ["valuation_date", "bench", "portfolio"], _DASHBOARD_SUMS)
    kept = filters.threshold_filter(lookups.allow_list(sums, allowed, "bench", "bench", "valuation_date"),
                                    "dtd_usd", threshold)
    day = F.date_format("valuation_date", "yyyy-MM-dd")
    return kept.select("valuation_date", "bench", "portfolio", "ytd_usd", "dtd_usd", "mtd_usd",
                       F.lit("").alias("comment"),
                       F.concat(F.col("bench"), F.lit(" "), day).alias("bench_key"),
                       F.concat(F.col("bench"), F.lit(" "), day, F.lit(" "), F.col("portfolio")).alias("portfolio_key"))


def pnl_portfolio_movers(spark: SparkSession, base: str) -> DataFrame:
    """Portfolios whose day's adjusted USD P&L moved by more than the threshold, per allowed bench."""
    transformed = pnl_by_portfolio_of(read_table(spark, base, "pnl_portfolio"),
                                      read_table(spark, base, "portfolio_attributes"))
    return portfolio_movers_of(transformed, read_table(spark, base, "bench_allow"))


def report_order_of(df: DataFrame) -> DataFrame:
    """Dashboard order: newest date first, then bench and portfolio ascending, NULLs last."""
    return df.orderBy(F.col("valuation_date").desc_nulls_last(), F.col("bench").asc_nulls_last(),
                      F.col("portfolio").asc_nulls_last())


def report_order(spark: SparkSession, base: str) -> DataFrame:
    """The movers dashboard in report order (the last step, so the sort is the only global one)."""
    return report_order_of(pnl_portfolio_movers(spark, base)).select("valuation_date", "bench", "portfolio", "dtd_usd")


def mask_unless(spark: SparkSession, base: str, gate: str = "data_status", passing: str = "OK") -> DataFrame:
    """Transformed portfolio P&L with bench and team blanked on rows that did not pass."""
    out = filters.mask_unless(pnl_by_portfolio(spark, base), gate, passing, ["bench", "team"])
    return out.select("valuation_date", "portfolio", "data_status", "bench", "team")


def latest_run(spark: SparkSession, base: str) -> DataFrame:
    """Latest run of each valuation date of the portfolio P&L feed."""
    out = runs.latest_run(read_table(spark, base, "pnl_portfolio"), ["reval_date"], "run_datetime")
    return out.select("run_datetime", "reval_date", "portfolio", "portfolio_ccy", "dtd_usd_and_adj",
                      "mtd_usd_and_adj", "ytd_usd_and_adj")


def date_window(spark: SparkSession, base: str, as_of: dt.date = dt.date(2023, 6, 15), lookback: int = 3,
                rebuild: bool = False, flush_start: dt.date = dt.date(2019, 1, 2)) -> DataFrame:
    """Portfolio P&L restricted to the daily window ending ``as_of`` (or the rebuild window)."""
    out = runs.date_window(read_table(spark, base, "pnl_portfolio"), "reval_date", as_of, lookback,
                           rebuild, flush_start)
    return out.select("run_datetime", "reval_date", "portfolio", "dtd_usd")


def pnl_history(spark: SparkSession, base: str) -> DataFrame:
    """The portfolio P&L history as a whole-table rebuild: the latest run of every date."""
    return runs.latest_run(read_table(spark, base, "pnl_portfolio"), ["reval_date"], "run_datetime")


def top_dates_latest_view(spark: SparkSession, base: str, n: int = 2) -> DataFrame:
    """Latest view: all history rows of the newest two valuation dates present."""
    return runs.top_dates(pnl_history(spark, base), n, "reval_date").select(
        "run_datetime", "reval_date", "portfolio", "dtd_usd_and_adj")


def top_dates_recent_view(spark: SparkSession, base: str) -> DataFrame:
    """Recent view: all history rows of the newest twelve valuation dates present."""
    return top_dates_latest_view(spark, base, n=12)


def effective_lookup(spark: SparkSession, base: str) -> DataFrame:
    """Deal P&L with bench and trader from the dated portfolio lookup (exact case, open bounds)."""
    deals = read_table(spark, base, "deal_pnl").select("deal_num", "run_datetime", "reval_date", "portfolio")
    out = lookups.effective_lookup(deals, read_table(spark, base, "portfolio_attributes"), "portfolio", "portfolio",
                                   "reval_date", {"bench": "bench", "trader": "trader"})
    return out.select("deal_num", "run_datetime", "reval_date", "portfolio", "bench", "trader")


def round_columns_query(spark: SparkSession, base: str) -> DataFrame:
    """Deal P&L with the USD money columns rounded to whole numbers (an absent name is ignored)."""
    deals = read_table(spark, base, "deal_pnl")
    out = round_columns(deals, ["dtd_usd", "mtd_usd", "ytd_usd", "no_such_column"])
    return out.select("deal_num", "run_datetime", "reval_date", "dtd_usd", "mtd_usd", "ytd_usd", "dtd_adj_usd")


def round_to_long_query(spark: SparkSession, base: str) -> DataFrame:
    """Deal P&L with the flagged portfolio-currency measures as whole-number bigints."""
    deals = read_table(spark, base, "deal_pnl")
    out = round_columns_to_long(deals, ["dtd_pf_ccy", "mtd_pf_ccy", "ytd_pf_ccy"])
    return out.select("deal_num", "run_datetime", "reval_date", "dtd_pf_ccy", "mtd_pf_ccy", "ytd_pf_ccy")


#: Looked-up columns of deal P&L in message order. Readers know the desk lookup by one name, so all messages use it.
DEAL_LOOKUP_CHECKS = [(c, "portfolio_attributes") for c in ["bench", "strategy", "team", "trader", "counterparty", "legal_entity"]]


def pnl_by_deal_of(deals: DataFrame, parties: DataFrame, attributes: DataFrame) -> DataFrame:
    """Latest run per date; counterparty and legal-entity names; desk attributes; lookup errors,
    status and freshness; every measure rounded to bigint."""
    latest = (runs.latest_run(deals, ["reval_date"], "run_datetime")
              .withColumnRenamed("reval_date", "valuation_date").withColumnRenamed("deal_num", "deal_number"))
    d = "valuation_date"
    x = lookups.effective_lookup(latest, parties, "external_business_unit", "short_name", d,
                                 {"counterparty": "long_name", "__ts_cp": "last_updated_timestamp"})
    x = lookups.effective_lookup(x, parties, "internal_legal_entity", "short_name", d,
                                 {"legal_entity": "long_name", "__ts_le": "last_updated_timestamp"})
    x = lookups.effective_lookup(x, attributes, "portfolio", "portfolio", d,
                                 {**{c: c for c in DESK_ATTRIBUTES}, "__ts_pf": "last_updated_timestamp"})
    x = x.withColumn("data_status_description", quality.lookup_errors(DEAL_LOOKUP_CHECKS))
    x = x.withColumn("data_status", quality.row_status("data_status_description"))
    x = x.withColumn("refdata_datetime", quality.freshness(["__ts_cp", "__ts_le", "__ts_pf"]))
    return round_columns_to_long(x.drop("__ts_cp", "__ts_le", "__ts_pf"), PNL_MEASURES)


def pnl_by_deal(spark: SparkSession, base: str) -> DataFrame:
    """Deal-level P&L transformed for publication."""
    out = pnl_by_deal_of(read_table(spark, base, "deal_pnl"), read_table(spark, base, "counterparties"),
                         read_table(spark, base, "portfolio_attributes"))
    return out.select("valuation_date", "deal_number", "portfolio", "counterparty", "legal_entity",
                      *DESK_ATTRIBUTES, "dtd_usd_and_adj", "ytd_usd_and_adj", "data_status",
                      "data_status_description", "refdata_datetime")


# ---- reference SQL (DuckDB, tables registered as views under their names) ------------------

_ROUNDED = ", ".join(f"round({m}) AS {m}" for m in PNL_MEASURES)
_NL = "chr(10)"
_PF_FAILED = " || ".join(f"'Look up on {c} on portfolio_attributes failed' || {_NL}" for c in DESK_ATTRIBUTES)

#: Portfolio P&L transform (all columns) computed independently in SQL.
PNL_BY_PORTFOLIO_FULL_SQL = f"""
WITH p AS (
  SELECT * FROM pnl_portfolio WHERE reval_date BETWEEN DATE '2023-01-02' AND DATE '2026-01-02'
  QUALIFY run_datetime = max(run_datetime) OVER (PARTITION BY reval_date)),
j AS (
  SELECT p.*, a.bench, a.team, a.strategy, a.trader, a.last_updated_timestamp AS lut
  FROM p LEFT JOIN portfolio_attributes a
    ON upper(p.portfolio) = upper(a.portfolio) AND a.start_date IS NOT NULL AND a.start_date <= p.reval_date
   AND (a.end_date IS NULL OR p.reval_date <= a.end_date))
SELECT run_datetime, reval_date AS valuation_date, portfolio, portfolio_ccy, {_ROUNDED},
       bench, team, strategy, trader,
       CASE WHEN lut IS NULL THEN 'ERROR' ELSE 'OK' END AS data_status,
       CASE WHEN lut IS NULL THEN {_PF_FAILED} END AS data_status_description
FROM j"""

PNL_BY_PORTFOLIO_SQL = f"""
SELECT run_datetime, valuation_date, portfolio, portfolio_ccy, dtd_pf_ccy, dtd_usd, dtd_usd_and_adj,
       mtd_usd_and_adj, ytd_usd_and_adj, bench, team, strategy, trader, data_status, data_status_description
FROM ({PNL_BY_PORTFOLIO_FULL_SQL})"""

_ALLOWED = """EXISTS (SELECT 1 FROM bench_allow b WHERE b.bench = s.bench AND b.start_date <= s.valuation_date
                      AND (b.end_date IS NULL OR s.valuation_date <= b.end_date))"""

PNL_BENCH_APPROVALS_SQL = f"""
WITH t AS ({PNL_BY_PORTFOLIO_FULL_SQL}),
s AS (
  SELECT valuation_date, bench, round(sum(coalesce(ytd_usd_and_adj, 0))) AS ytd_usd,
         round(sum(coalesce(dtd_usd_and_adj, 0))) AS dtd_usd, round(sum(coalesce(mtd_usd_and_adj, 0))) AS mtd_usd
  FROM t WHERE bench IS NOT NULL AND valuation_date > DATE '2019-12-31' GROUP BY valuation_date, bench)
SELECT valuation_date, bench, ytd_usd, dtd_usd, mtd_usd, false AS trader_signed_off, false AS controller_signed_off,
       '' AS trader_comment, '' AS controller_comment, bench || ' ' || strftime(valuation_date, '%Y-%m-%d') AS report_key,
       'OK' AS data_status
FROM s WHERE {_ALLOWED}"""

PNL_PORTFOLIO_MOVERS_SQL = f"""
WITH t AS ({PNL_BY_PORTFOLIO_FULL_SQL}),
s AS (
  SELECT valuation_date, bench, portfolio, round(sum(coalesce(ytd_usd_and_adj, 0))) AS ytd_usd,
         round(sum(coalesce(dtd_usd_and_adj, 0))) AS dtd_usd, round(sum(coalesce(mtd_usd_and_adj, 0))) AS mtd_usd
  FROM t WHERE bench IS NOT NULL AND valuation_date > DATE '2019-12-31' GROUP BY valuation_date, bench, portfolio)
SELECT valuation_date, bench, portfolio, ytd_usd, dtd_usd, mtd_usd, '' AS comment,
       bench || ' ' || strftime(valuation_date, '%Y-%m-%d') AS bench_key,
       bench || ' ' || strftime(valuation_date, '%Y-%m-%d') || ' ' || portfolio AS portfolio_key
FROM s WHERE {_ALLOWED} AND (dtd_usd > 50000 OR dtd_usd < -50000)"""

REPORT_ORDER_SQL = f"""
SELECT valuation_date, bench, portfolio, dtd_usd FROM ({PNL_PORTFOLIO_MOVERS_SQL})
ORDER BY valuation_date DESC, bench ASC NULLS LAST, portfolio ASC NULLS LAST"""

MASK_UNLESS_SQL = f"""
SELECT valuation_date, portfolio, data_status,
       CASE WHEN data_status = 'OK' THEN bench END AS bench, CASE WHEN data_status = 'OK' THEN team END AS team
FROM ({PNL_BY_PORTFOLIO_FULL_SQL})"""

LATEST_RUN_SQL = """
SELECT run_datetime, reval_date, portfolio, portfolio_ccy, dtd_usd_and_adj, mtd_usd_and_adj, ytd_usd_and_adj
FROM pnl_portfolio QUALIFY run_datetime = max(run_datetime) OVER (PARTITION BY reval_date)"""

DATE_WINDOW_SQL = """
SELECT run_datetime, reval_date, portfolio, dtd_usd FROM pnl_portfolio
WHERE reval_date BETWEEN DATE '2023-06-15' - INTERVAL 3 DAY AND DATE '2023-06-15'"""

_TOP_DATES = """
WITH h AS (SELECT * FROM pnl_portfolio QUALIFY run_datetime = max(run_datetime) OVER (PARTITION BY reval_date))
SELECT run_datetime, reval_date, portfolio, dtd_usd_and_adj FROM h
WHERE reval_date IN (SELECT DISTINCT reval_date FROM h WHERE reval_date IS NOT NULL ORDER BY reval_date DESC LIMIT {n})"""

TOP_DATES_LATEST_VIEW_SQL = _TOP_DATES.format(n=2)
TOP_DATES_RECENT_VIEW_SQL = _TOP_DATES.format(n=12)

EFFECTIVE_LOOKUP_SQL = """
SELECT d.deal_num, d.run_datetime, d.reval_date, d.portfolio, a.bench, a.trader
FROM deal_pnl d LEFT JOIN portfolio_attributes a
  ON d.portfolio = a.portfolio AND d.reval_date IS NOT NULL
 AND (a.start_date IS NULL OR a.start_date <= d.reval_date) AND (a.end_date IS NULL OR d.reval_date <= a.end_date)"""

ROUND_COLUMNS_SQL = """
SELECT deal_num, run_datetime, reval_date, round(dtd_usd) AS dtd_usd, round(mtd_usd) AS mtd_usd,
       round(ytd_usd) AS ytd_usd, dtd_adj_usd
FROM deal_pnl"""

ROUND_TO_LONG_SQL = """
SELECT deal_num, run_datetime, reval_date, CAST(round(dtd_pf_ccy) AS BIGINT) AS dtd_pf_ccy,
       CAST(round(mtd_pf_ccy) AS BIGINT) AS mtd_pf_ccy, CAST(round(ytd_pf_ccy) AS BIGINT) AS ytd_pf_ccy
FROM deal_pnl"""

_DATED = "(x.start_date IS NULL OR x.start_date <= l.reval_date) AND (x.end_date IS NULL OR l.reval_date <= x.end_date)"


def _msg(col: str, table: str) -> str:
    return f"CASE WHEN {col} IS NULL THEN 'Look up of {table} on {col} failed.' || chr(10) ELSE '' END"


_DEAL_DESC = " || ".join(_msg(c, t) for c, t in DEAL_LOOKUP_CHECKS)

PNL_BY_DEAL_SQL = f"""
WITH l AS (SELECT * FROM deal_pnl QUALIFY run_datetime = max(run_datetime) OVER (PARTITION BY reval_date)),
j AS (
  SELECT l.reval_date AS valuation_date, l.deal_num AS deal_number, l.portfolio,
         cp.long_name AS counterparty, le.long_name AS legal_entity, pa.bench, pa.team, pa.strategy, pa.trader,
         l.dtd_usd_and_adj, l.ytd_usd_and_adj,
         greatest(cp.last_updated_timestamp, le.last_updated_timestamp, pa.last_updated_timestamp) AS refdata_datetime
  FROM l
  LEFT JOIN counterparties cp ON cp.short_name = l.external_business_unit AND l.reval_date IS NOT NULL
       AND {_DATED.replace('x.', 'cp.')}
  LEFT JOIN counterparties le ON le.short_name = l.internal_legal_entity AND l.reval_date IS NOT NULL
       AND {_DATED.replace('x.', 'le.')}
  LEFT JOIN portfolio_attributes pa ON pa.portfolio = l.portfolio AND l.reval_date IS NOT NULL
       AND {_DATED.replace('x.', 'pa.')}),
k AS (SELECT *, {_DEAL_DESC} AS data_status_description FROM j)
SELECT valuation_date, deal_number, portfolio, counterparty, legal_entity, bench, team, strategy, trader,
       CAST(round(dtd_usd_and_adj) AS BIGINT) AS dtd_usd_and_adj, CAST(round(ytd_usd_and_adj) AS BIGINT) AS ytd_usd_and_adj,
       CASE WHEN contains(data_status_description, 'failed') THEN 'ERROR' ELSE 'OK' END AS data_status,
       data_status_description, refdata_datetime
FROM k"""
