"""Calendar-month splitting and proration of delivery intervals.

Each interval becomes one row per month it touches, with a native ``sequence`` + ``explode`` (no
UDF), so the work stays inside whole-stage code generation and scales with the rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from desklake.functions.dates import months_touched


def split_by_month(df: DataFrame, start: str, end: str, month_col: str = "month",
                   clip_start: str = "month_start", clip_end: str = "month_end", days_col: str = "days") -> DataFrame:
    """One row per calendar month the inclusive ``[start, end]`` touches, with the clipped bounds
    and the inclusive day count; NULL or reversed intervals give no rows."""
    exploded = df.withColumn(month_col, F.explode(months_touched(start, end)))
    clipped_start = F.greatest(F.col(start), F.col(month_col))
    clipped_end = F.least(F.col(end), F.last_day(F.col(month_col)))
    return (exploded.withColumn(clip_start, clipped_start).withColumn(clip_end, clipped_end)
            .withColumn(days_col, (F.datediff(F.col(clip_end), F.col(clip_start)) + 1).cast("int")))


def prorate_by_month(df: DataFrame, start: str, end: str, measures: dict[str, str], scale: int = 6,
                     bucket_start: str = "bucket_start_date", bucket_end: str = "bucket_end_date",
                     days_col: str = "days") -> DataFrame:
    """Spread each measure over the months of its interval in proportion to days:
    ``round(days * (value / total_days), scale)``, halves away from zero; NULL stays NULL.

    ``measures`` maps output name -> input column. The bucket columns hold whole-month bounds.
    """
    split = split_by_month(df, start, end, month_col="__month", clip_start="__clip_s", clip_end="__clip_e",
                           days_col=days_col)
    total = F.datediff(F.col(end), F.col(start)) + 1
    out = split.withColumns({name: F.round(F.col(days_col) * (F.col(src) / total), scale)
                             for name, src in measures.items()})
    return (out.withColumn(bucket_start, F.col("__month")).withColumn(bucket_end, F.last_day("__month"))
            .drop("__month", "__clip_s", "__clip_e"))
