"""Reviews for the desk's controllers: what restatements changed, whether deals add up to their portfolios, and which
lookups lack what the feeds use."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from desklake.operators.joins import in_force, sized_broadcast
from desklake.operators.runs import latest_run
from desklake.sources.tables import read_table

#: Least change of a portfolio's sum that counts, and least difference that breaks a reconciliation.
CHANGE, BREAK = 0.01, 0.5


def restatement_impact_of(pnl: DataFrame) -> DataFrame:
    """Portfolios whose daily P&L differs between the first and the latest run of a date.

    Both runs are summed in one pass over the rows of restated dates, so no day is held twice.
    """
    runs = (pnl.where("reval_date IS NOT NULL AND run_datetime IS NOT NULL").groupBy("reval_date")
            .agg(F.min("run_datetime").alias("first_run"), F.max("run_datetime").alias("latest_run")).where("first_run < latest_run"))
    rows = pnl.join(sized_broadcast(runs), "reval_date").where("run_datetime IN (first_run, latest_run)")
    amount = F.coalesce("dtd_usd_and_adj", F.lit(0.0))
    side = lambda run: F.sum(F.when(F.col("run_datetime") == F.col(run), amount))
    both = (rows.groupBy(F.col("reval_date").alias("valuation_date"), F.upper("portfolio").alias("portfolio"), "first_run", "latest_run")
            .agg(side("first_run").alias("first_dtd_usd"), side("latest_run").alias("latest_dtd_usd")))
    change = F.coalesce("latest_dtd_usd", F.lit(0.0)) - F.coalesce("first_dtd_usd", F.lit(0.0))
    status = (F.when(F.col("first_dtd_usd").isNull(), "added").when(F.col("latest_dtd_usd").isNull(), "removed")
              .when(F.abs(change) >= CHANGE, "changed"))
    return both.withColumn("change", change).withColumn("status", status).where("status IS NOT NULL")


def pnl_restatement_impact(spark: SparkSession, base: str) -> DataFrame:
    """What restatements changed in the portfolio P&L."""
    return restatement_impact_of(read_table(spark, base, "pnl_portfolio"))


def reconciliation_of(portfolios: DataFrame, deals: DataFrame) -> DataFrame:
    """Each portfolio's daily P&L beside the sum of its deals, from the latest run of each side."""
    def side(df: DataFrame, book: bool) -> DataFrame:
        rows = latest_run(df, ["reval_date"], "run_datetime").where("reval_date IS NOT NULL")
        return rows.select(F.col("reval_date").alias("valuation_date"), F.upper("portfolio").alias("portfolio"),
                           F.coalesce("dtd_usd_and_adj", F.lit(0.0)).alias("amount"), F.lit(book).alias("book"))
    total = lambda book: F.sum(F.when(F.col("book") == F.lit(book), F.col("amount")))
    both = (side(portfolios, True).unionByName(side(deals, False)).groupBy("valuation_date", "portfolio")
            .agg(total(True).alias("portfolio_dtd_usd"), total(False).alias("deal_dtd_usd")))
    difference = F.coalesce("portfolio_dtd_usd", F.lit(0.0)) - F.coalesce("deal_dtd_usd", F.lit(0.0))
    status = (F.when(F.col("deal_dtd_usd").isNull(), "no_deals").when(F.col("portfolio_dtd_usd").isNull(), "no_portfolio")
              .when(F.abs(difference) < BREAK, "ok").otherwise("break"))
    return both.withColumn("difference", difference).withColumn("status", status)


def pnl_reconciliation(spark: SparkSession, base: str) -> DataFrame:
    """Portfolio P&L reconciled with deal P&L."""
    return reconciliation_of(read_table(spark, base, "pnl_portfolio"), read_table(spark, base, "deal_pnl"))


def lookup_gaps(used: DataFrame, validity: DataFrame) -> DataFrame:
    """Values that no lookup row covers on some of their dates, and why.

    ``used``: ``feed, column_name, lookup, value, date``, a row each time a value is used. ``validity``: ``lookup, key,
    start_date, end_date``. Uses are counted per date first, so the joins see each value once a date.
    """
    daily = used.where("value IS NOT NULL AND date IS NOT NULL").groupBy("feed", "column_name", "lookup", "value", "date").agg(F.count("*").alias("n"))
    covers = (daily["lookup"] == validity["lookup"]) & (daily["value"] == validity["key"]) & in_force(
        daily["date"], validity["start_date"], validity["end_date"])
    gaps = daily.join(validity, covers, "left_anti").groupBy("feed", "column_name", "lookup", "value").agg(
        F.sum("n").alias("missing_rows"), F.min("date").alias("first_date"), F.max("date").alias("last_date"))
    exact = validity.select("lookup", F.col("key").alias("value")).distinct().withColumn("known", F.lit(True))
    folded = validity.select("lookup", F.upper("key").alias("folded")).distinct().withColumn("alike", F.lit(True))
    reason = F.when(F.col("known"), "dates").when(F.col("alike"), "case").otherwise("unknown")
    return (gaps.join(exact, ["lookup", "value"], "left").withColumn("folded", F.upper("value")).join(folded, ["lookup", "folded"], "left")
            .select("feed", "column_name", "value", "missing_rows", "first_date", "last_date", reason.alias("reason")))


#: Feeds with their date column and, for each column that is looked up, the lookup table.
LOOKED_UP = {
    "pnl_portfolio": ("reval_date", {"portfolio": "portfolio_attributes"}),
    "deal_pnl": ("reval_date", {"portfolio": "portfolio_attributes", "internal_legal_entity": "counterparties",
                                "external_business_unit": "counterparties"}),
    "physical_exposure": ("current_cob_date", {"book": "portfolio_attributes", "legal_entity": "counterparties",
                                               "counterparty": "counterparties"}),
}
LOOKUP_KEYS = {"portfolio_attributes": "portfolio", "counterparties": "short_name"}


def refdata_gaps(spark: SparkSession, base: str) -> DataFrame:
    """Portfolios and party codes that the feeds use but the lookup tables lack on those dates."""
    union = lambda frames: reduce(DataFrame.unionByName, frames)
    uses = [read_table(spark, base, feed).select(F.lit(feed).alias("feed"), F.col(date).alias("date"), F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.lit(lookup).alias("lookup"), F.col(c).alias("value")) for c, lookup in columns.items()])))
        for feed, (date, columns) in LOOKED_UP.items()]
    validity = [read_table(spark, base, lookup).select(F.lit(lookup).alias("lookup"), F.col(key).alias("key"), "start_date", "end_date")
                for lookup, key in LOOKUP_KEYS.items()]
    return lookup_gaps(union(uses), union(validity))


# ---- reference SQL (DuckDB, tables registered as views under their names) ------------------

PNL_RESTATEMENT_IMPACT_SQL = """
WITH r AS (SELECT reval_date, min(run_datetime) AS first_run, max(run_datetime) AS latest_run FROM pnl_portfolio
           WHERE reval_date IS NOT NULL AND run_datetime IS NOT NULL GROUP BY reval_date HAVING count(DISTINCT run_datetime) > 1),
s AS (SELECT reval_date, run_datetime, upper(portfolio) AS portfolio, sum(coalesce(dtd_usd_and_adj, 0)) AS v FROM pnl_portfolio GROUP BY ALL),
a AS (SELECT r.*, portfolio, v FROM r JOIN s ON s.reval_date = r.reval_date AND s.run_datetime = r.first_run),
b AS (SELECT r.*, portfolio, v FROM r JOIN s ON s.reval_date = r.reval_date AND s.run_datetime = r.latest_run)
SELECT coalesce(a.reval_date, b.reval_date) AS valuation_date, coalesce(a.portfolio, b.portfolio) AS portfolio,
       coalesce(a.first_run, b.first_run) AS first_run, coalesce(a.latest_run, b.latest_run) AS latest_run,
       a.v AS first_dtd_usd, b.v AS latest_dtd_usd, coalesce(b.v, 0) - coalesce(a.v, 0) AS change,
       CASE WHEN a.v IS NULL THEN 'added' WHEN b.v IS NULL THEN 'removed' ELSE 'changed' END AS status
FROM a FULL OUTER JOIN b ON a.reval_date = b.reval_date AND a.portfolio = b.portfolio
WHERE a.v IS NULL OR b.v IS NULL OR abs(a.v - b.v) >= 0.01"""

PNL_RECONCILIATION_SQL = """
WITH p AS (SELECT reval_date AS d, upper(portfolio) AS k, sum(coalesce(dtd_usd_and_adj, 0)) AS v FROM (
             SELECT * FROM pnl_portfolio QUALIFY run_datetime = max(run_datetime) OVER (PARTITION BY reval_date))
           WHERE reval_date IS NOT NULL GROUP BY ALL),
q AS (SELECT reval_date AS d, upper(portfolio) AS k, sum(coalesce(dtd_usd_and_adj, 0)) AS v FROM (
        SELECT * FROM deal_pnl QUALIFY run_datetime = max(run_datetime) OVER (PARTITION BY reval_date))
      WHERE reval_date IS NOT NULL GROUP BY ALL)
SELECT coalesce(p.d, q.d) AS valuation_date, coalesce(p.k, q.k) AS portfolio, p.v AS portfolio_dtd_usd, q.v AS deal_dtd_usd,
       coalesce(p.v, 0) - coalesce(q.v, 0) AS difference,
       CASE WHEN q.d IS NULL THEN 'no_deals' WHEN p.d IS NULL THEN 'no_portfolio' WHEN abs(p.v - q.v) < 0.5 THEN 'ok' ELSE 'break' END AS status
FROM p FULL OUTER JOIN q ON p.d = q.d AND p.k IS NOT DISTINCT FROM q.k"""

REFDATA_GAPS_SQL = """
WITH u AS (
  SELECT 'pnl_portfolio' AS feed, 'portfolio' AS c, 'p' AS t, portfolio AS v, reval_date AS d FROM pnl_portfolio
  UNION ALL SELECT 'deal_pnl', 'portfolio', 'p', portfolio, reval_date FROM deal_pnl
  UNION ALL SELECT 'deal_pnl', 'internal_legal_entity', 'c', internal_legal_entity, reval_date FROM deal_pnl
  UNION ALL SELECT 'deal_pnl', 'external_business_unit', 'c', external_business_unit, reval_date FROM deal_pnl
  UNION ALL SELECT 'physical_exposure', 'book', 'p', book, current_cob_date FROM physical_exposure
  UNION ALL SELECT 'physical_exposure', 'legal_entity', 'c', legal_entity, current_cob_date FROM physical_exposure
  UNION ALL SELECT 'physical_exposure', 'counterparty', 'c', counterparty, current_cob_date FROM physical_exposure),
l AS (SELECT 'p' AS t, portfolio AS k, start_date, end_date FROM portfolio_attributes
      UNION ALL SELECT 'c', short_name, start_date, end_date FROM counterparties),
m AS (SELECT * FROM u WHERE v IS NOT NULL AND d IS NOT NULL AND NOT EXISTS (
        SELECT 1 FROM l WHERE l.t = u.t AND l.k = u.v AND coalesce(l.start_date <= u.d, TRUE) AND coalesce(u.d <= l.end_date, TRUE)))
SELECT feed, c AS column_name, v AS value, count(*) AS missing_rows, min(d) AS first_date, max(d) AS last_date,
       CASE WHEN EXISTS (SELECT 1 FROM l WHERE l.t = m.t AND l.k = m.v) THEN 'dates'
            WHEN EXISTS (SELECT 1 FROM l WHERE l.t = m.t AND upper(l.k) = upper(m.v)) THEN 'case' ELSE 'unknown' END AS reason
FROM m GROUP BY feed, c, t, v"""
