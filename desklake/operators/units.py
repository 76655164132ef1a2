"""Unit conversion on fact rows: conformed units, per-target rates, multi-unit deltas."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from desklake.operators import lookups

#: Standard (conformed) unit of each unit type of the conversion table.
STANDARD_UNITS = {"Energy": "MMBtu", "Mass": "BBL"}


def conformed_units(rates: DataFrame, business_unit: str = "LNG", standard: dict[str, str] | None = None) -> DataFrame:
    """Conformed-unit table of one business-unit family, derived from the conversion table: each
    source unit maps to the standard unit of its unit type."""
    standard = standard or STANDARD_UNITS
    target = F.lit(None).cast("string")
    for unit_type, unit in standard.items():
        target = F.when(F.col("unit_type") == unit_type, F.lit(unit)).otherwise(target)
    return (rates.select(F.lit(business_unit).alias("business_unit"), F.col("from_unit"), target.alias("conformed_unit"))
            .where(F.col("conformed_unit").isNotNull()).distinct())


def distinct_rates(rates: DataFrame) -> DataFrame:
    """The conversion table without repeated identical rows, so a repeat cannot multiply facts."""
    return rates.dropDuplicates(["from_unit", "to_unit", "conversion", "start_date", "end_date"])


def rates_by_period(rates: DataFrame, targets: dict[str, str], dated: bool = True) -> DataFrame:
    """The conversion table as one row per unit and period: ``from_unit, start_date, end_date`` and, for each
    output name of ``targets``, the rate to that unit (NULL where none is in force).

    Validity periods may overlap, so they are cut where any of them begins or ends; the periods of one unit are then
    disjoint, and a fact needs one join for all its targets. Several rates to one unit in one period give a row
    each. Unless ``dated``, all versions count at any time.
    """
    first, last = F.lit("0001-01-01").cast("date"), F.lit("9999-12-31").cast("date")
    begin, end = F.coalesce("start_date", first), F.coalesce(F.date_add("end_date", 1), last)
    version = F.struct("to_unit", "conversion", begin.alias("begin"), end.alias("end"))
    cuts = F.array(begin, end) if dated else F.array(first, last)
    units = (distinct_rates(rates).where(F.col("to_unit").isin(list(targets.values()))).groupBy("from_unit")
             .agg(F.array_sort(F.array_distinct(F.flatten(F.collect_list(cuts)))).alias("cuts"), F.collect_list(version).alias("versions")))
    period = F.transform(F.slice("cuts", 1, F.size("cuts") - 1), lambda cut, i: F.struct(cut.alias("begin"), F.get("cuts", i + 1).alias("end")))
    x = units.select("from_unit", "versions", F.explode(period).alias("period"))
    for name, unit in targets.items():
        held = lambda v: (v["to_unit"] == unit) & ((v["begin"] <= F.col("period.begin")) & (F.col("period.begin") < v["end"]) if dated else F.lit(True))
        x = x.withColumn(name, F.explode_outer(F.transform(F.filter("versions", held), lambda v: v["conversion"])))
    open_end = F.when(F.col("period.end") != last, F.date_sub("period.end", 1))
    return x.select("from_unit", F.col("period.begin").alias("start_date"), open_end.alias("end_date"), *targets)


def rates_to(facts: DataFrame, rates: DataFrame, unit_col: str, targets: dict[str, str], date_col: str | None) -> DataFrame:
    """Rates from ``unit_col`` to all ``targets`` (output name -> unit) by one join: 1.0 for the same unit, else the
    version in force on ``date_col`` (any version when ``date_col`` is None), else NULL."""
    table = rates_by_period(rates, targets, date_col is not None)
    x = lookups.effective_lookup(facts, table, unit_col, "from_unit", date_col, {name: name for name in targets})
    return x.withColumns({name: F.when(F.col(unit_col) == unit, F.lit(1.0)).otherwise(F.col(name)) for name, unit in targets.items()})


#: Target units of the multi-unit delta columns.
DELTA_UNITS = {"therms": "Therms", "mwh": "MWh", "mmbtu": "MMBtu", "bbl": "BBL"}
COAL_FACTOR = "API2"


def multi_unit_delta(facts: DataFrame, rates: DataFrame, delta_col: str, unit_col: str, risk_factor_col: str,
                     date_col: str | None, prefix: str = "mr_delta_", rounded: bool = True,
                     known_pair_zero: bool = False) -> DataFrame:
    """Delta restated in Therms, MWh, MMBtu and BBL, one output row per input row.

    Rounded variant: a missing rate leaves NULL (0 for BBL) and the three energy units are 0 for
    coal. Unrounded variant (``rounded=False, known_pair_zero=True``): no rounding, and 0 when the
    unit is known but the pair has no rate.
    """
    x = rates_to(facts, rates, unit_col, {f"__rate_{name}": unit for name, unit in DELTA_UNITS.items()}, date_col)
    for name in DELTA_UNITS:
        v: Column = F.col(delta_col) * F.col(f"__rate_{name}")
        if rounded:
            v = F.round(v, 0)
        if known_pair_zero:
            v = F.when(F.col(unit_col).isNotNull() & F.col(f"__rate_{name}").isNull(), F.lit(0.0)).otherwise(v)
        if name == "bbl" and rounded:
            v = F.coalesce(v, F.lit(0.0))
        if name != "bbl" and rounded:
            v = F.when(F.col(risk_factor_col) == COAL_FACTOR, F.lit(0.0)).otherwise(v)
        x = x.withColumn(f"{prefix}{name}", v)
    return x.drop(*[f"__rate_{n}" for n in DELTA_UNITS])
