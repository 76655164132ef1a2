"""Intermediate tables in the shared folder, and a join that survives hot keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from desklake.session import new_job_dir

#: Whether Spark deletes shuffle files when the query that wrote them ends, instead of when the driver next collects garbage.
CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
#: Rows up to which a table of identifiers or words is sent to every executor (tens of bytes each).
BROADCAST_ROWS = 1_000_000


class Stored:
    """Tables one job writes under a fresh folder of the shared location and reads again.

    A written table cuts the lineage: a lost executor costs the running stage, not the steps before
    it. ``drop`` removes a table that this object wrote once nothing needs it any more.
    """

    def __init__(self, spark: SparkSession, job: str) -> None:
        self.spark, self.root, self.count = spark, new_job_dir(spark, job), 0
        self.paths: dict[int, str] = {}
        self.order: list[DataFrame] = []

    def keep(self, df: DataFrame) -> DataFrame:
        """Write ``df`` and return the table read back. Shuffle files of the write go when it ends."""
        path = f"{self.root}/{self.count}"
        self.count += 1
        before = self.spark.conf.get(CLEANUP, None)
        self.spark.conf.set(CLEANUP, "true")
        try:
            df.write.option("compression", "zstd").parquet(path)
        finally:
            self.spark.conf.unset(CLEANUP) if before is None else self.spark.conf.set(CLEANUP, before)
        table = self.spark.read.schema(df.schema).parquet(path)
        self.paths[id(table)] = path
        self.order.append(table)
        return table

    def settle(self, result: DataFrame, since: int) -> DataFrame:
        """Write ``result`` and delete the tables kept after the first ``since`` ones, which it needed."""
        steps, result = self.order[since:], self.keep(result)
        for table in steps:
            self.drop(table)
        return result

    def drop(self, table: DataFrame) -> None:
        """Delete the files of a table that ``keep`` returned."""
        path = self.paths.pop(id(table), None)
        if path:
            jvm = self.spark._jvm
            target = jvm.org.apache.hadoop.fs.Path(path)
            target.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(target, True)


def broadcast_small(table: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """``table`` with a broadcast hint if it has at most ``rows`` rows, else as it is, to be joined by a
    shuffle. For stored tables of a few short columns: files say little about the size of such tables."""
    return F.broadcast(table) if table.count() <= rows else table


def join_hot(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Equi-join whose hot keys adaptive execution can split.

    A side that was just grouped by ``keys`` would keep that partitioning, and adaptive execution
    only splits a skewed partition when both sides are shuffled for the join itself. A second key
    derived from the first ones forces that shuffle; the grouped side is the small one.
    """
    check = F.xxhash64(*keys)
    return (left.withColumn("__hot", check).join(right.withColumn("__hot", check), [*keys, "__hot"], how)
            .drop("__hot"))
