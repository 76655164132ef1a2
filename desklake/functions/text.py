"""Cleaning of source text: header names and compact month numbers."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def clean_name(name: str) -> str:
    """Column name without the ``_-_`` separators some extracts use (``Hedge_Qty_-_Current`` ->
    ``Hedge_Qty_Current``) and without surrounding spaces."""
    return re.sub(r"_+-_+", "_", name.strip())


def clean_headers(df: DataFrame) -> DataFrame:
    """Rename every column to its cleaned name, in one projection."""
    return df.select([F.col(f"`{c}`").alias(clean_name(c)) for c in df.columns])


def month_from_yyyymm(col: Column | str) -> Column:
    """First day of the month written as an integer ``yyyyMM`` (e.g. 202403); NULL when invalid."""
    c = F.col(col) if isinstance(col, str) else col
    return F.try_to_date(c.cast("string"), "yyyyMM")
