"""Restatement detection: runs arriving for a day that already has a loaded run."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from desklake.operators.joins import sized_broadcast


def run_counts(df: DataFrame, date_col: str, run_col: str, feed: str | None = None) -> DataFrame:
    """Rows per (date, run), NULL dates and runs ignored; optionally tagged with the feed name."""
    counts = (df.where(F.col(date_col).isNotNull() & F.col(run_col).isNotNull())
              .groupBy(F.col(date_col).alias("reval_date"), F.col(run_col).alias("run"))
              .agg(F.count(F.lit(1)).alias("rows")))
    return counts.withColumn("feed", F.lit(feed)) if feed is not None else counts


def restatements(loaded: DataFrame, incoming: DataFrame, report_date: dt.date) -> DataFrame:
    """Pairs of an incoming and a loaded run for the same feed and date where the incoming run is
    later, with both row counts and a message.

    Both sides are per-run counts (one row per feed, date and run), so the join works on a table
    the size of the run calendar, never on fact rows.
    """
    inc = incoming.select("feed", "reval_date", F.col("run").alias("incoming_run"), F.col("rows").alias("incoming_rows"))
    old = sized_broadcast(loaded.select(F.col("feed").alias("__feed"), F.col("reval_date").alias("__date"),
                                        F.col("run").alias("loaded_run"), F.col("rows").alias("loaded_rows")))
    cond = ((inc["feed"].eqNullSafe(old["__feed"])) & (inc["reval_date"] == old["__date"])
            & (inc["incoming_run"] > old["loaded_run"]))
    pairs = inc.join(old, cond, "inner").drop("__feed", "__date")
    message = F.concat(F.lit("run "), F.col("incoming_run").cast("string"), F.lit(" restates "),
                       F.col("reval_date").cast("string"), F.lit(" already loaded by run "),
                       F.col("loaded_run").cast("string"))
    return pairs.select("feed", "reval_date", "incoming_run", "incoming_rows", "loaded_run", "loaded_rows",
                        message.alias("message"), F.lit(report_date).alias("report_date"))
