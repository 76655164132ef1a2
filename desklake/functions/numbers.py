"""Number expressions: lenient parsing of source text and whole-number rounding."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def parse_number(text: Column | str, dtype: str = "double") -> Column:
    """Source text to a number: every thousands comma removed, anything unparseable gives NULL."""
    return F.translate(_c(text), ",", "").try_cast(dtype)


def round_half_up(col: Column | str, scale: int = 0) -> Column:
    """Round halves away from zero (2.5 -> 3, -2.5 -> -3), keeping a double a double."""
    return F.round(_c(col), scale)


def round_to_long(col: Column | str) -> Column:
    """Round halves away from zero and return a 64-bit integer; NULL stays NULL."""
    return F.round(_c(col), 0).try_cast("long")


def round_columns(df: DataFrame, columns: list[str], scale: int = 0) -> DataFrame:
    """Round the listed float and double columns in place; names that are absent or not
    floating point are ignored. One ``select``, column order kept."""
    targets = {f.name for f in df.schema.fields
               if f.name in set(columns) and isinstance(f.dataType, (DoubleType, FloatType))}
    return df.select([round_half_up(c, scale).cast(df.schema[c].dataType).alias(c) if c in targets else F.col(c)
                      for c in df.columns])


def round_columns_to_long(df: DataFrame, columns: list[str]) -> DataFrame:
    """Round the listed columns and make them bigint; other columns unchanged."""
    wanted = set(columns)
    return df.select([round_to_long(c).alias(c) if c in wanted else F.col(c) for c in df.columns])
