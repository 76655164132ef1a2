"""Row classification expressions: financial or physical books, suffix flags, currency routing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def physical_financial(portfolio: Column | str) -> Column:
    """``Financial`` when the name contains ``FIN`` (tested first), ``Physical`` for ``PHYS``, else NULL."""
    p = _c(portfolio)
    return F.when(p.contains("FIN"), F.lit("Financial")).when(p.contains("PHYS"), F.lit("Physical"))


def book_for(portfolio: Column | str, kind: Column, wanted: str) -> Column:
    """The portfolio when its classification is ``wanted``, else NULL."""
    return F.when(kind == F.lit(wanted), _c(portfolio))


def ends_with_any(text: Column | str, suffixes: list[str]) -> Column:
    """True when the text ends with one of the suffixes; false for NULL text."""
    t = _c(text)
    hit = None
    for s in suffixes:
        e = t.endswith(s)
        hit = e if hit is None else (hit | e)
    return F.coalesce(hit, F.lit(False))


def any_nonzero(cols: list[str]) -> Column:
    """True when any column is set and not zero."""
    hit = None
    for c in cols:
        e = F.coalesce(F.col(c) != 0, F.lit(False))
        hit = e if hit is None else (hit | e)
    return hit


#: FX risk factors whose currency deltas are routed to a currency column.
FX_ROUTES = {"FX_EUR": "EUR", "FX_GBP": "GBP"}


def currency_unit(uom: Column | str, risk_factor: Column | str, currency_uom: str = "Currency") -> Column:
    """``EUR``/``GBP`` for a currency-denominated delta on ``FX_EUR``/``FX_GBP``; otherwise the unit."""
    u, rf = _c(uom), _c(risk_factor)
    out = _c(uom)
    for factor, ccy in reversed(list(FX_ROUTES.items())):
        out = F.when((u == currency_uom) & (rf == factor), F.lit(ccy)).otherwise(out)
    return out


def currency_delta(delta: Column | str, uom: Column | str, risk_factor: Column | str, ccy: str,
                   otherwise: float | None = 0.0, currency_uom: str = "Currency") -> Column:
    """The delta on rows routed to ``ccy``; ``otherwise`` (0.0, or NULL) on every other row."""
    factor = {v: k for k, v in FX_ROUTES.items()}[ccy]
    routed = (_c(uom) == currency_uom) & (_c(risk_factor) == factor)
    return F.when(routed, _c(delta)).otherwise(F.lit(otherwise).cast("double"))
