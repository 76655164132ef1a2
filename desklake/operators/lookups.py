"""Lookups against small reference tables, most of them effective-dated (type-2) dimensions.

Every lookup is a left join that keeps each fact row: no match gives NULL attributes, and several
matching versions (overlaps, repeated rows) give one row each, as the reference data dictates.
Lookup tables grow far slower than facts. They are joined without a hint, so the planner checks
their size from file statistics against ``spark.sql.autoBroadcastJoinThreshold`` and broadcasts
them when they fit (no extra job), falling back to a shuffle join whose skewed keys adaptive
execution splits when a table outgrows the bound.
"""

from __future__ import annotations

import datetime as dt
import itertools
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from desklake.functions.quality import ERROR, OK
from desklake.operators.joins import in_force

_ids = itertools.count()


def _prefix() -> str:
    return f"__lk{next(_ids)}_"


def effective_lookup(facts: DataFrame, ref: DataFrame, key: str | list[str], ref_key: str | list[str],
                     date_col: str | None, columns: dict[str, str], *, start: str = "start_date",
                     end: str = "end_date", case_insensitive: bool = False, null_start_open: bool = True,
                     how: str = "left", ref_filter: Column | None = None) -> DataFrame:
    """Attach ``columns`` (output name -> reference column) from the versions of ``ref`` in force.

    A version is in force when the keys are equal (optionally ignoring case) and
    ``start <= date <= end``; a NULL end is open, a NULL start is open unless ``null_start_open``
    is false, and a NULL fact date never matches. With ``date_col=None`` validity dates are ignored.
    """
    keys = [key] if isinstance(key, str) else list(key)
    ref_keys = [ref_key] if isinstance(ref_key, str) else list(ref_key)
    p = _prefix()
    if ref_filter is not None:
        ref = ref.where(ref_filter)

    def norm(c: Column) -> Column:
        return F.upper(c) if case_insensitive else c

    proj = [norm(F.col(k)).alias(f"{p}k{i}") for i, k in enumerate(ref_keys)]
    if date_col is not None:
        proj += [F.col(start).alias(f"{p}s"), F.col(end).alias(f"{p}e")]
    proj += [F.col(src).alias(out) for out, src in columns.items()]
    r = ref.select(proj)

    cond = reduce(lambda a, b: a & b, [norm(facts[k]) == r[f"{p}k{i}"] for i, k in enumerate(keys)])
    if date_col is not None:
        cond = cond & in_force(facts[date_col], r[f"{p}s"], r[f"{p}e"], null_start_open)
    joined = facts.join(r, cond, how)
    return joined.drop(*[c for c in r.columns if c.startswith(p)])


def equi_lookup(facts: DataFrame, ref: DataFrame, key: str | list[str], ref_key: str | list[str],
                columns: dict[str, str], ref_filter: Column | None = None, as_of: dt.date | None = None) -> DataFrame:
    """Left lookup on one or more keys ignoring validity dates; with ``as_of`` only versions in
    force on that date take part."""
    if as_of is not None:
        flt = in_force(F.lit(as_of), F.col("start_date"), F.col("end_date"))
        ref_filter = flt if ref_filter is None else (ref_filter & flt)
    return effective_lookup(facts, ref, key, ref_key, None, columns, ref_filter=ref_filter)


def effective_lookup_status(facts: DataFrame, ref: DataFrame, key: str, ref_key: str, date_col: str,
                            columns: dict[str, str], table: str, *, stamp: str = "last_updated_timestamp",
                            status_col: str = "data_status",
                            description_col: str = "data_status_description") -> DataFrame:
    """Case-insensitive dated lookup that also sets a row status.

    A NULL start date never matches. The status is ``ERROR`` when the matched update stamp is NULL
    (no match included); the description then lists ``Look up on <col> on <table> failed`` once
    per looked-up column, and is NULL for ``OK`` rows.
    """
    marker = f"__stamp_{table}"
    out = effective_lookup(facts, ref, key, ref_key, date_col, {**columns, marker: stamp},
                           case_insensitive=True, null_start_open=False)
    text = "".join(f"Look up on {c} on {table} failed\n" for c in columns)
    return (out.withColumn(status_col, F.when(F.col(marker).isNull(), F.lit(ERROR)).otherwise(F.lit(OK)))
               .withColumn(description_col, F.when(F.col(marker).isNull(), F.lit(text)).otherwise(F.lit(None).cast("string")))
               .withColumnRenamed(marker, f"{table}_refdata_datetime"))


def allow_list(facts: DataFrame, ref: DataFrame, key: str, ref_key: str, date_col: str,
               start: str = "start_date", end: str = "end_date") -> DataFrame:
    """Keep fact rows whose key is allowed on their date; several allowing rows do not multiply."""
    p = _prefix()
    r = ref.select(F.col(ref_key).alias(f"{p}k"), F.col(start).alias(f"{p}s"), F.col(end).alias(f"{p}e"))
    cond = (facts[key] == r[f"{p}k"]) & in_force(facts[date_col], r[f"{p}s"], r[f"{p}e"], null_start_open=False)
    return facts.join(r, cond, "left_semi")


def parameter_lookup(facts: DataFrame, params: DataFrame, parameter_type: str, name_col: str, date_col: str,
                     out: str = "factor", default: float = 1.0) -> DataFrame:
    """The value of the ``parameter_type`` parameter named by ``name_col`` in force on the row's
    date; ``default`` when none is. Several parameters in force give one row each."""
    joined = effective_lookup(facts, params, name_col, "name", date_col, {out: "value"},
                              ref_filter=F.col("parameter_type") == parameter_type)
    return joined.withColumn(out, F.coalesce(F.col(out), F.lit(default)))


def override_lookup(facts: DataFrame, curves: DataFrame, out: str = "reporting_curve_name",
                    value_col: str = "reporting_curve_name", default: str | None = "unmapped") -> DataFrame:
    """Reporting value from the option-curve mapping (by instrument type and risk factor) when it
    is set and not ``''``, else from the plain mapping (by projection index, or the risk factor
    when the index is NULL), else ``default``. Validity dates are ignored."""
    opt = f"__opt_{out}"
    plain = f"__plain_{out}"
    with_opt = equi_lookup(facts, curves, ["instrument_type", "risk_factor_name"],
                           ["instrument_type", "source_curve_name"], {opt: value_col},
                           ref_filter=F.col("instrument_type").isNotNull())
    plain_key = "__plain_key"
    with_plain = equi_lookup(with_opt.withColumn(plain_key, F.coalesce("projection_index", "risk_factor_name")),
                             curves, plain_key, "source_curve_name", {plain: value_col},
                             ref_filter=F.col("instrument_type").isNull())
    value = F.coalesce(F.nullif(F.col(opt), F.lit("")), F.col(plain), F.lit(default))
    return with_plain.withColumn(out, value).drop(opt, plain, plain_key)


def conversion_rate(facts: DataFrame, rates: DataFrame, from_col: str, to_unit: str | Column,
                    out: str = "rate", as_of: dt.date | None = None) -> DataFrame:
    """Rate to convert ``from_col`` into ``to_unit``: 1.0 for the same unit, else the table's
    (exact-case) rate, else NULL. No inverse or chained rates; several rows multiply the fact."""
    to = F.lit(to_unit) if isinstance(to_unit, str) else to_unit
    tmp = "__to_unit"
    joined = equi_lookup(facts.withColumn(tmp, to), rates, [from_col, tmp], ["from_unit", "to_unit"],
                         {"__table_rate": "conversion"}, as_of=as_of)
    rate = F.when(F.col(from_col) == F.col(tmp), F.lit(1.0)).otherwise(F.col("__table_rate"))
    return joined.withColumn(out, rate).drop("__table_rate", tmp)


def missing_rates(with_rate: DataFrame, from_col: str, to_col: str, rate_col: str = "rate",
                  strict: bool = False) -> DataFrame:
    """Distinct unit pairs with no rate. In strict mode, raise an error naming them when any exist."""
    pairs = (with_rate.where(F.col(rate_col).isNull())
             .select(F.col(from_col).alias("from_unit"), F.col(to_col).alias("to_unit")).distinct())
    if strict:
        # Distinct unit pairs are bounded by the unit vocabulary, so they are listed in full.
        found = pairs.collect()
        if found:
            listed = ", ".join(f"{r.from_unit} -> {r.to_unit}" for r in found)
            raise ValueError(f"no conversion rate for unit pairs: {listed}")
    return pairs


def required_rate(from_col: str, to_col: str, rate_col: str) -> Column:
    """The rate, or an error naming the unit pair that has none, raised when the row is computed."""
    name = lambda c: F.coalesce(F.col(c), F.lit("NULL"))
    message = F.concat(F.lit("no conversion rate for unit pair: "), name(from_col), F.lit(" -> "), name(to_col))
    return F.when(F.col(rate_col).isNull(), F.raise_error(message).cast("double")).otherwise(F.col(rate_col))


def conformed_unit(facts: DataFrame, units: DataFrame, bu_col: str, uom_col: str, out: str = "conformed_uom",
                   business_unit: str | None = None) -> DataFrame:
    """Standard unit of the row's business unit for its unit; an unmapped unit stays as it is.

    ``units`` has ``business_unit, from_unit, conformed_unit``; ``business_unit`` pins one unit
    family for every row instead of the row's own.
    """
    tmp = "__bu_key"
    keyed = facts.withColumn(tmp, F.lit(business_unit) if business_unit else F.col(bu_col))
    joined = equi_lookup(keyed, units, [tmp, uom_col], ["business_unit", "from_unit"], {"__conformed_match": "conformed_unit"})
    return joined.withColumn(out, F.coalesce(F.col("__conformed_match"), F.col(uom_col))).drop("__conformed_match", tmp)


def scalar_rate(rates: DataFrame, from_unit: str, to_unit: str) -> DataFrame:
    """One-row table holding the greatest rate for a unit pair (NULL when the pair is absent)."""
    return (rates.where((F.col("from_unit") == from_unit) & (F.col("to_unit") == to_unit))
            .agg(F.max("conversion").alias(f"rate_{from_unit}_{to_unit}")))


def apply_scalar_rates(facts: DataFrame, rates: DataFrame, pairs: list[tuple[str, str]]) -> DataFrame:
    """Put each pair's single rate on every fact row, as an uncorrelated scalar subquery (one
    aggregated value computed once, no join)."""
    return facts.withColumns({f"rate_{f}_{t}": scalar_rate(rates, f, t).scalar() for f, t in pairs})
