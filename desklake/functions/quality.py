"""Row-level data-quality columns. Bad rows are kept and flagged, never dropped."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

OK, ERROR = "OK", "ERROR"


def lookup_errors(checks: list[tuple[str, str]], template: str = "Look up of {table} on {col} failed.\n") -> Column:
    """One message per NULL looked-up column, joined in the order given; ``''`` when all are set.

    ``checks`` holds ``(column, table)`` pairs.
    """
    parts = [F.when(F.col(c).isNull(), F.lit(template.format(table=t, col=c))) for c, t in checks]
    return F.concat_ws("", *parts)


def row_status(description: Column | str, nonempty: bool = False) -> Column:
    """``ERROR`` when the description mentions a failure (or, with ``nonempty``, is not empty)."""
    d = F.col(description) if isinstance(description, str) else description
    bad = (F.coalesce(d, F.lit("")) != "") if nonempty else d.contains("failed")
    return F.when(bad, F.lit(ERROR)).otherwise(F.lit(OK))


def missing_match_status(marker: Column | str) -> Column:
    """``ERROR`` when the lookup's marker column (its matched start date or stamp) is NULL."""
    m = F.col(marker) if isinstance(marker, str) else marker
    return F.when(m.isNull(), F.lit(ERROR)).otherwise(F.lit(OK))


def freshness(stamps: list[str]) -> Column:
    """Newest update stamp among the lookups a row matched; NULL stamps are skipped."""
    if len(stamps) == 1:
        return F.col(stamps[0])
    return F.greatest(*[F.col(s) for s in stamps])
