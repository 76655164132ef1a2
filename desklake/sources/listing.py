"""Incremental or full reload, decided by comparing the current file listing with the last load's."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NEW, REMOVED, UNCHANGED, CHANGED = "new", "removed", "unchanged", "changed"
APPEND, FULL = "append", "full"


def load_plan(current: DataFrame, previous: DataFrame) -> DataFrame:
    """Per path: ``new``, ``removed``, ``unchanged`` (same size and modified time) or ``changed``,
    and one mode for the whole drop: ``append`` unless something changed or was removed."""
    cur = current.select("path", F.col("size").alias("c_size"), F.col("modified").alias("c_mod"))
    prev = previous.select("path", F.col("size").alias("p_size"), F.col("modified").alias("p_mod"))
    both = cur.join(prev, "path", "full_outer")
    status = (F.when(F.col("p_size").isNull() & F.col("p_mod").isNull(), F.lit(NEW))
              .when(F.col("c_size").isNull() & F.col("c_mod").isNull(), F.lit(REMOVED))
              .when(F.col("c_size").eqNullSafe(F.col("p_size")) & F.col("c_mod").eqNullSafe(F.col("p_mod")), F.lit(UNCHANGED))
              .otherwise(F.lit(CHANGED)))
    planned = both.select("path", status.alias("status"))
    full = planned.where(F.col("status").isin(CHANGED, REMOVED)).select(F.lit(1).alias("x"))
    mode = F.when(full.exists(), F.lit(FULL)).otherwise(F.lit(APPEND))
    return planned.withColumn("mode", mode)


def incremental_or_full(files: DataFrame, previous: DataFrame, process: Callable[[DataFrame], DataFrame],
                        out_path: str) -> str:
    """Append the processed new files when the drop only adds files; otherwise reprocess every
    file and overwrite. Returns the mode used."""
    plan = load_plan(files, previous)
    mode = plan.select("mode").first()
    if mode is None:
        return APPEND
    if mode["mode"] == APPEND:
        new = files.join(plan.where(F.col("status") == NEW).select("path"), "path", "left_semi")
        process(new).write.mode("append").parquet(out_path)
        return APPEND
    process(files).write.mode("overwrite").parquet(out_path)
    return FULL
