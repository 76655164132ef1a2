"""Schema contracts: an ordered list of fields with per-field rules, compiled into one ``select``.

A field may be renamed from a source column, filled with a constant, copied from another column,
parsed from text with a pattern, flagged for whole-number rounding, and tagged with the schema
version that introduced it. Every operator here is a single projection, so Catalyst prunes the
columns a contract does not need all the way down to the scan.
"""

from __future__ import annotations

from dataclasses import dataclass, field as dc_field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from desklake.functions.numbers import parse_number, round_to_long

DEFAULT_DATE_PATTERN = "yyyy-MM-dd"
DEFAULT_TIMESTAMP_PATTERN = "yyyy-MM-dd HH:mm:ss"

#: Marks a constant that is a typed NULL rather than a value.
NULL = object()


@dataclass(frozen=True)
class Field:
    name: str
    dtype: str = "string"          # string, int, long, double, float, date, timestamp, boolean
    source: str | None = None      # rename from this column
    default: object = None         # constant value (NULL for a typed NULL); a present source wins
    copy: str | None = None        # duplicate this (output) column
    pattern: str | None = None     # parse pattern for dates and timestamps
    strip_commas: bool = False     # thousands commas are removed before a numeric parse
    rounding: bool = False         # round to a whole number and store as bigint
    since: int = 1                 # schema version that introduced the field


@dataclass(frozen=True)
class Contract:
    fields: tuple[Field, ...] = dc_field(default_factory=tuple)

    @property
    def names(self) -> list[str]:
        return [f.name for f in self.fields]

    def field(self, name: str) -> Field:
        for f in self.fields:
            if f.name == name:
                return f
        raise KeyError(name)

    def upto(self, version: int) -> "Contract":
        return Contract(tuple(f for f in self.fields if f.since <= version))


def parse_text(col: Column, f: Field) -> Column:
    """Typed value of source text under field ``f``; text that does not parse gives NULL."""
    t = f.dtype
    if t == "string":
        return col
    if t in ("int", "long", "bigint", "double", "float"):
        return parse_number(col, t) if f.strip_commas else col.try_cast(t)
    if t == "date":
        return F.try_to_date(col, f.pattern or DEFAULT_DATE_PATTERN)
    if t == "timestamp":
        # The text is UTC wall-clock time; the offset pins it regardless of the session zone.
        pattern = (f.pattern or DEFAULT_TIMESTAMP_PATTERN) + "XXX"
        return F.try_to_timestamp(F.concat(col, F.lit("+00:00")), F.lit(pattern))
    if t == "boolean":
        return col.try_cast("boolean")
    raise ValueError(f"unsupported type {t!r} for field {f.name}")


def cast_by_contract(df: DataFrame, contract: Contract) -> DataFrame:
    """Parse every string column the contract types; other columns keep name, position and value."""
    typed = {f.name: f for f in contract.fields}
    cols = []
    for name, dtype in df.dtypes:
        f = typed.get(name)
        if f is not None and dtype == "string" and f.dtype != "string":
            cols.append(parse_text(F.col(name), f).alias(name))
        elif f is not None and dtype != "string" and f.dtype not in ("string", dtype):
            cols.append(F.col(name).try_cast(f.dtype).alias(name))
        else:
            cols.append(F.col(name))
    return df.select(cols)


def rename_by_contract(df: DataFrame, contract: Contract) -> DataFrame:
    """Rename each field's source column to the field name; an absent source is ignored."""
    renames = {f.source: f.name for f in contract.fields if f.source and f.source in df.columns}
    return df.select([F.col(c).alias(renames.get(c, c)) for c in df.columns])


def _constant(f: Field) -> Column:
    value = None if f.default is NULL else f.default
    return F.lit(value).cast("bigint" if f.dtype == "long" else f.dtype)


def constants_by_contract(df: DataFrame, contract: Contract) -> DataFrame:
    """Add constant and NULL placeholder fields; a field whose source column exists keeps the source."""
    adds = {f.name: _constant(f) for f in contract.fields
            if f.default is not None and not (f.source and f.source in df.columns)}
    return df.withColumns(adds) if adds else df


def copy_by_contract(df: DataFrame, contract: Contract) -> DataFrame:
    """Copy one column over (or into) another."""
    copies = {f.name: F.col(f.copy) for f in contract.fields if f.copy}
    return df.withColumns(copies) if copies else df


def select_by_contract(df: DataFrame, contract: Contract) -> DataFrame:
    """Exactly the contract's columns, in order; a missing column is an error."""
    missing = [n for n in contract.names if n not in df.columns]
    if missing:
        raise ValueError(f"columns missing for the contract: {missing}")
    return df.select(*contract.names)


def select_by_version(df: DataFrame, contract: Contract, version: int) -> DataFrame:
    """Only the fields introduced at or before ``version``, in contract order."""
    return select_by_contract(df, contract.upto(version))


def round_by_contract(df: DataFrame, contract: Contract) -> DataFrame:
    """Round the contract's flagged fields to whole numbers, as bigint."""
    flagged = {f.name for f in contract.fields if f.rounding}
    return df.select([round_to_long(c).alias(c) if c in flagged else F.col(c) for c in df.columns])


def apply_contract(df: DataFrame, contract: Contract, parse: bool = False) -> DataFrame:
    """Rename, fill constants, copy, optionally parse text, round flagged fields and order the
    columns, all in one projection."""
    present = set(df.columns)
    exprs: dict[str, Column] = {}
    for f in contract.fields:
        if f.source and f.source in present:
            e = F.col(f.source)
        elif f.name in present:
            e = F.col(f.name)
        elif f.default is not None:
            e = _constant(f)
        elif f.copy:
            e = exprs[f.copy] if f.copy in exprs else F.col(f.copy)
        else:
            raise ValueError(f"no input for contract field {f.name}")
        if parse:
            e = parse_text(e, f)
        if f.rounding:
            e = round_to_long(e)
        exprs[f.name] = e
    return df.select([e.alias(n) for n, e in exprs.items()])
