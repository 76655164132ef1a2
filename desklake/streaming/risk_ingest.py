"""Incremental typing of raw risk-summary lines with Structured Streaming.

New raw files are picked up by the file source, typed by the same contract as the batch job and
appended through the file sink. The sink's commit log and the query checkpoint make every raw line
land exactly once across stops and restarts; ``availableNow`` processes whatever has arrived and
stops. No watermark is used: a late restatement run is as welcome as any other line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from desklake.plans.risk import type_risk_summary


def ingest_risk_summary(spark: SparkSession, source_path: str, typed_path: str, checkpoint: str,
                        max_files_per_trigger: int | None = None, schema=None) -> None:
    """Type every raw file not yet processed and append it to ``typed_path``, then stop."""
    schema = schema or spark.read.parquet(source_path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    raw = reader.parquet(source_path)
    query = (type_risk_summary(raw).writeStream.format("parquet").outputMode("append")
             .option("checkpointLocation", checkpoint).option("path", typed_path)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def read_typed(spark: SparkSession, typed_path: str) -> DataFrame:
    """The typed table written by the stream (only committed files are read)."""
    return spark.read.parquet(typed_path)


def risk_summary_stream_ingest(spark: SparkSession, base: str, typed_path: str | None = None) -> DataFrame:
    """Run the incremental ingest over the raw extract into ``typed_path`` (a fresh folder under
    the shared root by default) and return the typed table."""
    from desklake.schemas import RISK_SUMMARY
    from desklake.session import new_job_dir
    from desklake.sources.tables import table_glob, table_path

    root = new_job_dir(spark, "risk_summary_stream_ingest")
    typed_path = typed_path or f"{root}/typed"
    schema = spark.read.parquet(table_path(base, "risk_summary_raw")).schema
    ingest_risk_summary(spark, table_glob(base, "risk_summary_raw"), typed_path, f"{root}/checkpoint", schema=schema)
    return read_typed(spark, typed_path).select(*RISK_SUMMARY.names)
