"""Aggregations: Greek totals, unit-conversion pivots, freshness stamps, load counts, dashboards."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sum_by(df: DataFrame, keys: list[str], measures: list[str]) -> DataFrame:
    """Sum measures per key (NULL keys form groups; NULL measures are skipped; all NULL gives NULL).
    Spark aggregates partially before the shuffle, so a hot key ships one row per partition."""
    return df.groupBy(*keys).agg(*[F.sum(m).alias(m) for m in measures])


def sum_as_zero(df: DataFrame, keys: list[str], measures: dict[str, str], scale: int | None = 0) -> DataFrame:
    """Sum with NULL counted as 0, then round; ``measures`` maps output name -> input column."""
    aggs = []
    for out, src in measures.items():
        total = F.sum(F.coalesce(F.col(src), F.lit(0.0)))
        aggs.append((F.round(total, scale) if scale is not None else total).alias(out))
    return df.groupBy(*keys).agg(*aggs)


def conversion_matrix(rates: DataFrame, targets: list[str], from_col: str = "from_unit", to_col: str = "to_unit",
                      value_col: str = "conversion") -> DataFrame:
    """One row per source unit, one column per target unit holding the sum of its rates (repeated
    and superseded versions are summed); NULL when no row, or all rates NULL. The target list is
    passed, so no extra job is needed to discover the pivot values."""
    return rates.groupBy(from_col).pivot(to_col, targets).agg(F.sum(value_col))


def global_freshness(tables: list[DataFrame], stamp: str = "last_updated_timestamp") -> DataFrame:
    """One-row table: the newest non-NULL update stamp across the given lookup tables."""
    stamps = reduce(lambda a, b: a.unionByName(b), [t.select(F.col(stamp).alias("refdata_datetime")) for t in tables])
    return stamps.agg(F.max("refdata_datetime").alias("refdata_datetime"))


def count_by(df: DataFrame, keys: list[str], out: str = "row_count") -> DataFrame:
    """Row count per key tuple, NULLs forming their own groups."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(out))
