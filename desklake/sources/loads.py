"""Typed tables of file drops, with a manifest that says which files they hold.

Every load writes a part of its own: typed rows, an error log and a header log. Last of all it writes a
manifest, the list of all files that count and the part that holds each. Readers and the next load go by the
newest whole manifest only. So a load that breaks off between two writes has changed nothing, and running it
again repairs it. A load only adds parts, and removes none.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from desklake.sources import feed_files as ff
from desklake.sources.listing import FULL, NEW, UNCHANGED, load_plan
from desklake.sources.tables import child_folders

TYPED, ERRORS, HEADERS = "typed", "errors", "headers"


class FeedStore:
    """The loaded files of one feed under ``root``. ``typed`` turns file records into typed rows that keep
    ``path`` and ``record_number``."""

    def __init__(self, spark: SparkSession, root: str, typed: Callable[[DataFrame], DataFrame]) -> None:
        self.spark, self.root, self.typed = spark, root.rstrip("/"), typed

    def _manifests(self) -> list[int]:
        return sorted(int(name) for name in child_folders(self.spark, f"{self.root}/manifest"))

    def manifest(self) -> DataFrame | None:
        """``path, size, modified, part`` of every file that counts, or None before the first load."""
        for number in reversed(self._manifests()):
            path = f"{self.root}/manifest/{number}"
            if child_folders(self.spark, path, "_SUCCESS"):
                return self.spark.read.schema("path string, size long, modified timestamp, part string").parquet(path)
        return None

    def _tables(self, records: DataFrame) -> dict[str, DataFrame]:
        return {TYPED: self.typed(records), ERRORS: ff.error_log(records), HEADERS: ff.header_log(records)}

    def read(self, table: str) -> DataFrame:
        """The typed rows, error log or header log of all files that count."""
        schema = self._tables(self.spark.createDataFrame([], ff.RECORD_SCHEMA))[table].schema
        parts = [r.part for r in self.manifest().select("part").distinct().collect()]
        if not parts:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*[f"{self.root}/{table}/{part}" for part in sorted(parts)])

    def load(self, files: DataFrame) -> str | None:
        """Bring the tables in line with ``files`` (``path, size, modified, content``), the whole current drop.

        Only new files are read, unless a loaded file has changed or is gone: then all are. Returns what was
        done (``append`` or ``full``), or None if there was nothing to do.
        """
        listing, known = files.select("path", "size", "modified"), self.manifest()
        mode, todo, kept = FULL, files, None
        if known is not None:
            plan = load_plan(listing, known).persist()
            found = {(r.status, r.mode) for r in plan.select("status", "mode").distinct().collect()}
            if {status for status, _ in found} <= {UNCHANGED}:
                return None
            mode = found.pop()[1]
            if mode != FULL:
                new = plan.where(F.col("status") == NEW).select("path")
                todo, listing, kept = (df.join(new, "path", how) for df, how in ((files, "left_semi"), (listing, "left_semi"), (known, "left_anti")))
        part, records = uuid.uuid4().hex, ff.tokenize(todo).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            for table, rows in self._tables(records).items():
                rows.write.parquet(f"{self.root}/{table}/{part}")
        finally:
            records.unpersist()
        listing = listing.select("path", "size", "modified", F.lit(part).alias("part"))
        number = max(self._manifests(), default=0) + 1
        (listing if kept is None else kept.unionByName(listing)).write.parquet(f"{self.root}/manifest/{number}")
        return mode


def file_audit(store: FeedStore, names: list[str]) -> DataFrame:
    """What became of every loaded file: its data records, those rejected for missing cells, and how its header
    departs from the columns ``names`` of the feed."""
    typed = store.read(TYPED).groupBy("path").agg(F.count("*").alias("loaded"))
    errors = store.read(ERRORS).groupBy("path").agg(F.count("record_number").alias("rejected"),
                                                    F.bool_or(F.col("record_number").isNull()).alias("unreadable"))
    files = store.manifest().select("path").join(typed, "path", "left").join(errors, "path", "left").join(store.read(HEADERS), "path", "left")
    unreadable = F.coalesce("unreadable", F.lit(False))
    loaded, rejected = F.coalesce("loaded", F.lit(0)), F.coalesce("rejected", F.lit(0))
    header, contract = F.coalesce("header", F.array().cast("array<string>")), F.array(*map(F.lit, names))
    return files.select(
        "path", F.when(unreadable, "unreadable").when(rejected > 0, "partial").otherwise("loaded").alias("status"),
        (loaded + rejected).alias("records"), loaded.alias("loaded"), rejected.alias("rejected"),
        F.when(~unreadable, F.array_except(contract, header)).alias("missing_columns"),
        F.when(~unreadable, F.filter(header, lambda name: ~name.isin(names))).alias("extra_columns"))
