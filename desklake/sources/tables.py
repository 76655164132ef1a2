"""Reading and writing whole tables (Parquet)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read the table ``name`` stored under ``base``."""
    return spark.read.parquet(table_path(base, name))


def read_facts(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read a fact table, spread over at least as many partitions as the cluster has cores.

    A table stored as one unsplittable file (one Parquet row group, one compressed CSV) scans as
    a single task, which would leave every later per-row step on one core. Only then is it
    redistributed round-robin; a table already scanned in enough splits is returned as is, so at
    scale this adds no shuffle.
    """
    return spread(read_table(spark, base, name))


def spread(df: DataFrame) -> DataFrame:
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def write_table(df: DataFrame, path: str, mode: str = "overwrite", partition_by: list[str] | None = None) -> None:
    """Write ``df`` as Parquet by replace (``overwrite``) or ``append``.

    With ``partition_by`` and the session's ``partitionOverwriteMode=dynamic``, an overwrite
    rewrites only the partitions present in ``df`` and leaves the rest of the table alone.
    """
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def replace_partitions(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Overwrite only the partitions of ``path`` that ``df`` holds rows for."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by).parquet(path))


def table_glob(base: str, name: str) -> str:
    """A glob naming exactly one stored table file, usable as a file-stream source path (a plain
    file path is not accepted there; a glob is)."""
    return f"{base.rstrip('/')}/{{{name}.parquet}}"


def child_folders(spark: SparkSession, path: str, pattern: str = "[!_.]*") -> list[str]:
    """Names of what lies in a folder of the session's file systems and matches ``pattern``; none if there is no
    such folder."""
    target = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/{pattern}")
    found = target.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(target)
    return [status.getPath().getName() for status in found or []]
