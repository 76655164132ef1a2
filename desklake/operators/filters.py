"""Row filters and fills: blank lines, scope exclusions, thresholds, masks and fallbacks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def drop_blank_rows(df: DataFrame, measures: list[str]) -> DataFrame:
    """Drop junk lines whose listed measures are all NULL; every other row stays, repeats included."""
    return df.na.drop(how="all", subset=measures)


def scope_filter(df: DataFrame, exclude: dict[str, list[str]] | None = None,
                 prefixes: dict[str, str] | None = None) -> DataFrame:
    """Keep rows whose columns avoid the exclusion lists and start with the required prefixes.

    Comparisons are exact; a NULL in any tested column drops the row.
    """
    cond: Column = F.lit(True)
    for col, values in (exclude or {}).items():
        cond = cond & F.col(col).isNotNull() & ~F.col(col).isin(values)
    for col, prefix in (prefixes or {}).items():
        cond = cond & F.col(col).startswith(prefix)
    return df.where(cond)


def threshold_filter(df: DataFrame, col: str, limit: float) -> DataFrame:
    """Rows whose value lies strictly outside ``[-limit, limit]``."""
    return df.where((F.col(col) > limit) | (F.col(col) < -limit))


def mask_unless(df: DataFrame, gate: str, passing: str, columns: list[str]) -> DataFrame:
    """Set ``columns`` to NULL unless ``gate`` equals ``passing`` exactly (a NULL gate masks)."""
    ok = F.coalesce(F.col(gate) == passing, F.lit(False))
    return df.withColumns({c: F.when(ok, F.col(c)).otherwise(F.lit(None).cast(df.schema[c].dataType))
                           for c in columns})


def fill_from(df: DataFrame, target: str, fallback: str) -> DataFrame:
    """A NULL ``target`` takes the value of ``fallback``."""
    return df.withColumn(target, F.coalesce(F.col(target), F.col(fallback)))


def replace_value(df: DataFrame, col: str, value: str, replacement: str) -> DataFrame:
    """Replace one exact value (e.g. an ``unmapped`` marker) by another; ``''`` is not missing."""
    return df.withColumn(col, F.when(F.col(col) == value, F.lit(replacement)).otherwise(F.col(col)))
