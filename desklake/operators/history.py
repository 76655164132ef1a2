"""Restatable history: one surviving run per date (or per date and source), stamped with its load time.

A batch replaces the dates it touches *whole*, even rows the new run no longer carries, and leaves
every other date alone. Stored as Parquet partitioned by those keys, that is exactly a dynamic
partition overwrite: the merge writes only the batch's partitions and never reads the history, so
its cost follows the batch, not the table. NULL keys land in Hive's default partition and read
back as NULL, so they merge null-safely too.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, TimestampType

from desklake.operators.joins import null_safe_on, sized_broadcast
from desklake.operators.runs import latest_run
from desklake.operators.sets import except_keys
from desklake.session import ensure_checkpoint_dir
from desklake.sources.tables import child_folders

STAMP = "hist_datetime"


def as_utc(value: dt.datetime | str) -> dt.datetime:
    if isinstance(value, dt.datetime):
        return value if value.tzinfo else value.replace(tzinfo=dt.timezone.utc)
    parsed = dt.datetime.fromisoformat(value.replace("Z", "+00:00"))
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=dt.timezone.utc)


def stamp(df: DataFrame, loaded_at: dt.datetime | str, col: str = STAMP) -> DataFrame:
    """Put the load time on every row."""
    return df.withColumn(col, F.lit(as_utc(loaded_at)).cast("timestamp"))


def batch_to_merge(batch: DataFrame, keys: list[str], run_col: str, loaded_at: dt.datetime | str) -> DataFrame:
    """The batch rows that enter history: its latest run per key, stamped ``loaded_at``."""
    return stamp(latest_run(batch, keys, run_col), loaded_at)


def merge_history(history: DataFrame, batch: DataFrame, keys: list[str], run_col: str,
                  loaded_at: dt.datetime | str) -> DataFrame:
    """History after merging ``batch``: history rows of untouched keys plus the batch's kept rows.
    Merging the same batch twice gives the same rows as once."""
    kept = batch_to_merge(batch, keys, run_col, loaded_at)
    return except_keys(history, kept, keys).unionByName(kept, allowMissingColumns=True)


def rebuild_history(typed: DataFrame, keys: list[str], run_col: str, loaded_at: dt.datetime | str) -> DataFrame:
    """Full rebuild: the latest run per key over the whole input, stamped ``loaded_at``."""
    return batch_to_merge(typed, keys, run_col, loaded_at)


def replay_history(typed: DataFrame, keys: list[str], run_col: str) -> DataFrame:
    """History as if every run day had been merged in order, each stamped at the midnight after
    its run day.

    Each merge replaces a touched key whole by its latest run of that day, so after the last day
    the survivor of a key is its overall latest run, stamped by that run's day. This computes the
    end state in one pass (one aggregate, one broadcast semi-join) instead of one job per day.
    """
    dated = typed.where(F.col(run_col).isNotNull())
    kept = latest_run(dated, keys, run_col)
    return kept.withColumn(STAMP, F.date_add(F.to_date(F.col(run_col)), 1).cast("timestamp"))


# ---- stored history -------------------------------------------------------------------------

def by_partition(df: DataFrame, keys: list[str]) -> DataFrame:
    """Group rows by their table partition before writing: adaptive execution then writes about
    one file per partition and splits an oversized (hot) partition over several tasks and files."""
    return df.hint("rebalance", *keys)


def write_partitions(df: DataFrame, path: str, keys: list[str]) -> None:
    """Overwrite only the partitions of ``path`` that ``df`` has rows for."""
    (by_partition(df, keys).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*keys).parquet(path))


def store_rebuild(typed: DataFrame, path: str, keys: list[str], run_col: str, loaded_at: dt.datetime | str,
                  partition_keys: list[str] | None = None) -> None:
    """Flush: discard the stored history and write the stamped rebuild (static overwrite)."""
    partition_keys = partition_keys or keys
    (by_partition(rebuild_history(typed, keys, run_col, loaded_at), partition_keys).write.mode("overwrite")
     .option("partitionOverwriteMode", "static").partitionBy(*partition_keys).parquet(path))


def store_merge(batch: DataFrame, path: str, keys: list[str], run_col: str, loaded_at: dt.datetime | str,
                partition_keys: list[str] | None = None) -> bool:
    """Merge a batch into the stored history, rewriting only the touched partitions.

    By default the table is partitioned by the merge keys, so the kept batch rows are exactly the
    new content of their partitions and the history is never read. With coarser
    ``partition_keys`` (for example the date when merging by date and source), the touched
    partitions are read back (partition pruning), their rows of untouched keys kept, and the
    result checkpointed to cut its lineage to the files it is about to replace. An empty batch
    changes nothing. Returns whether anything was written.
    """
    partition_keys = partition_keys or keys
    kept = batch_to_merge(batch, keys, run_col, loaded_at)
    if kept.isEmpty():
        return False
    if list(partition_keys) == list(keys):
        write_partitions(kept, path, keys)
        return True
    spark = kept.sparkSession
    try:
        stored = read_history(spark, path, kept.schema)
    except AnalysisException:
        # No history yet: the batch is the whole content of its partitions.
        write_partitions(kept, path, partition_keys)
        return True
    touched = sized_broadcast(kept.select(*partition_keys).distinct())
    old = stored.join(touched, null_safe_on(stored, touched, partition_keys), "left_semi")
    merged = except_keys(old, kept, keys).unionByName(kept)
    ensure_checkpoint_dir(spark)
    write_partitions(merged.checkpoint(), path, partition_keys)
    return True


def with_stamp(schema: StructType) -> StructType:
    """A copy of ``schema`` with the history stamp column added (the original is left untouched)."""
    return StructType(list(schema.fields) + [StructField(STAMP, TimestampType())])


def read_history(spark: SparkSession, path: str, schema=None, columns: list[str] | None = None) -> DataFrame:
    """Read the stored history with schema merging (older partitions get NULL in newer columns).
    With ``schema`` the partition columns keep their declared types."""
    reader = spark.read.option("mergeSchema", "true")
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.parquet(path)
    return df.select(*columns) if columns else df


def newest_dates(spark: SparkSession, path: str, n: int, date_col: str, schema=None) -> DataFrame:
    """All rows of the ``n`` newest dates of a history partitioned by ``date_col`` alone.

    The dates come from the names of the partitions, so only the files of those dates are read.
    """
    stored = read_history(spark, path, schema)
    names = [name.removeprefix(f"{date_col}=") for name in child_folders(spark, path, f"{date_col}=[0-9]*")]
    return stored.where(F.col(date_col).isin([dt.date.fromisoformat(name) for name in sorted(names)[-n:]]))
