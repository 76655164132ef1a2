"""Limit-exposure rules: lagged oil indices split into weighted legs, hub mirrors."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from desklake.functions import dates
from desklake.operators import lookups
from desklake.operators.joins import in_force

#: Lagged oil indices: risk factor, name of its weight parameter, lag in months.
LAG_LEGS = [("JCC", "M1", 1), ("JCC", "M2", 2), ("JLC", "M4", 4), ("JLC", "M5", 5)]
#: Suffix marking a lagged leg's risk factor.
LEG_SUFFIX = " - BD"


def lagged_index_split(df: DataFrame, params: DataFrame, deltas: list[str], factor_col: str = "risk_factor_name",
                       date_col: str = "valuation_date", start_col: str = "bucket_start_date", end_col: str = "bucket_end_date",
                       legs: list[tuple[str, str, int]] | None = None) -> DataFrame:
    """Replace each row whose risk factor is a lagged index by one row per leg, in one pass over the rows.

    The index averages prices of earlier months, so a leg moves the bucket back by its lag (the end to
    its month's last day), relabels the bucket and the risk factor, and scales every delta: 0 once the
    moved bucket ends on or before the valuation date; inside the bucket, weight times the share of the
    valuation month's weekdays still to come; otherwise the weight. The projection index stays, so hub
    mirrors still find the legs. Weights are the ``LAG_WEIGHT`` parameters in force (1 when none is).
    """
    none = F.lit(None).cast("struct<weight:string,lag:int>")
    chosen = F.array(none)
    by_factor: dict[str, list] = {}
    for factor, weight, lag in legs or LAG_LEGS:
        by_factor.setdefault(factor, []).append(F.struct(F.lit(weight).alias("weight"), F.lit(lag).alias("lag")))
    for factor, own in by_factor.items():
        chosen = F.when(F.col(factor_col) == factor, F.array(*own)).otherwise(chosen)
    x = df.withColumn("__leg", F.explode(chosen)).withColumn("__weight_name", F.col("__leg.weight"))
    x = lookups.parameter_lookup(x, params, "LAG_WEIGHT", "__weight_name", date_col, out="__weight")
    is_leg, back = F.col("__leg").isNotNull(), -F.coalesce(F.col("__leg.lag"), F.lit(0))
    x = x.withColumns({start_col: F.when(is_leg, F.add_months(start_col, back)).otherwise(F.col(start_col)),
                       end_col: F.when(is_leg, F.last_day(F.add_months(end_col, back))).otherwise(F.col(end_col))})
    d, s, e = F.col(date_col), F.col(start_col), F.col(end_col)
    month_days = dates.weekday_count(F.trunc(d, "month").cast("date"), F.last_day(d))
    factor = (F.when(e <= d, F.lit(0.0))
              .when((s <= d) & (d < e), F.col("__weight") * dates.weekday_count(F.date_add(d, 1), F.last_day(d)) / month_days)
              .otherwise(F.col("__weight")))
    changed = {c: F.col(c) * factor for c in deltas} | {factor_col: F.concat(F.col(factor_col), F.lit(LEG_SUFFIX))}
    labels = {"bucket_month": dates.month_label(e, " "), "bucket_quarter": dates.quarter_label(e),
              "bucket_season": dates.season_label(e), "bucket_year": dates.year_label(e)}
    changed |= {c: label for c, label in labels.items() if c in df.columns}
    return x.withColumns({c: F.when(is_leg, v).otherwise(F.col(c)) for c, v in changed.items()}).select(*df.columns)


def hub_mirror(df: DataFrame, params: DataFrame, scaled: list[str], parameter_type: str = "HUB_MIRROR",
               factor_col: str = "risk_factor_name", name_col: str = "projection_index",
               date_col: str = "analysis_date") -> DataFrame:
    """Every row, plus one copy per hub parameter in force for its index, with ``scaled`` columns
    multiplied by the parameter and the risk factor set to the parameter type."""
    own = params.where(F.col("parameter_type") == parameter_type).groupBy(F.col("name").alias("__name")).agg(
        F.collect_list(F.struct("value", "start_date", "end_date")).alias("__hubs"))
    # The row itself comes first, then a copy for each hub, so the rows are read once.
    held = F.filter("__hubs", lambda hub: in_force(F.col(date_col), hub["start_date"], hub["end_date"]))
    itself = F.array(F.lit(None).cast("struct<value:double,start_date:date,end_date:date>"))
    x = df.join(own, df[name_col] == own["__name"], "left").withColumn("__hub", F.explode(F.concat(itself, F.coalesce(held, F.array()))))
    changed = {c: F.col(c) * F.col("__hub.value") for c in scaled} | {factor_col: F.lit(parameter_type)}
    return x.withColumns({c: F.when(F.col("__hub").isNotNull(), v).otherwise(F.col(c)) for c, v in changed.items()}).select(*df.columns)
