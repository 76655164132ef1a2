"""Keep the portfolio P&L history current from a stream of typed runs.

Each micro-batch (``foreachBatch``) first appends its runs to the typed table, in a folder named
by the batch id (partitioned by date inside) so that a batch replayed after a failure overwrites
its own earlier attempt instead of duplicating it. It then recomputes the latest run of every
date the batch touched from *all* runs received so far -- reading only those dates' partitions --
and rewrites only those date partitions of the history. An older
run arriving after a newer one therefore never replaces it, late restatements are never dropped,
and no stream state or watermark is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from desklake.operators.history import STAMP, by_partition, with_stamp, write_partitions
from desklake.operators.runs import latest_run

DATE, RUN = "reval_date", "run_datetime"


def merge_batch(batch: DataFrame, batch_id: int, typed_path: str, history_path: str) -> None:
    spark = batch.sparkSession
    by_partition(batch, [DATE]).write.mode("overwrite").partitionBy(DATE).parquet(f"{typed_path}/batch={batch_id}")
    # The dates one increment touches are bounded by the calendar, so they are listed on the
    # driver and turned into a partition filter: only those dates of the received runs are read.
    rows = batch.where(F.col(DATE).isNotNull() & F.col(RUN).isNotNull())
    touched = [r[0] for r in rows.select(DATE).distinct().collect()]
    if not touched:
        return
    received = spark.read.parquet(typed_path).where(F.col(DATE).isin(touched)).drop("batch")
    kept = latest_run(received, [DATE], RUN)
    # The survivor is stamped with its own run time: the stream has no load clock of its own.
    write_partitions(kept.withColumn(STAMP, F.col(RUN)), history_path, [DATE])


def merge_pnl_stream(spark: SparkSession, source_path: str, typed_path: str, history_path: str, checkpoint: str,
                     max_files_per_trigger: int | None = None, schema=None) -> None:
    """Process every available typed P&L run into the history, then stop."""
    schema = schema or spark.read.parquet(source_path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    source = reader.parquet(source_path)
    query = (source.writeStream.option("checkpointLocation", checkpoint)
             .foreachBatch(lambda df, i: merge_batch(df, i, typed_path, history_path))
             .trigger(availableNow=True).start())
    query.awaitTermination()


def read_history(spark: SparkSession, history_path: str, schema) -> DataFrame:
    """The stored history with the feed's column types (partition columns included)."""
    return spark.read.schema(schema).parquet(history_path)


def pnl_history_stream_merge(spark: SparkSession, base: str) -> DataFrame:
    """Stream the typed portfolio P&L runs into a fresh history and return its final rows."""
    from desklake.session import new_job_dir
    from desklake.sources.tables import table_glob, table_path

    root = new_job_dir(spark, "pnl_history_stream_merge")
    schema = spark.read.parquet(table_path(base, "pnl_portfolio")).schema
    merge_pnl_stream(spark, table_glob(base, "pnl_portfolio"), f"{root}/typed", f"{root}/history",
                     f"{root}/checkpoint", schema=schema)
    history = read_history(spark, f"{root}/history", with_stamp(schema))
    return history.select(RUN, DATE, "portfolio", "dtd_usd_and_adj")


#: Final history of the stream computed in SQL: the latest run of every dated valuation day.
PNL_HISTORY_STREAM_MERGE_SQL = """
SELECT run_datetime, reval_date, portfolio, dtd_usd_and_adj FROM pnl_portfolio
WHERE run_datetime IS NOT NULL AND reval_date IS NOT NULL
QUALIFY run_datetime = max(run_datetime) OVER (PARTITION BY reval_date)"""
