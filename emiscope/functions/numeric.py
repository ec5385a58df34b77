"""Numeric column helpers: logs, finiteness, scaling, binning, labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Seven map bins over log tonnes, left-closed; the last bin is unbounded.
LOG_BIN_EDGES = (0.0, 5.0, 9.0, 12.0, 17.0, 21.0, 22.0, float("inf"))

BILLION = 1e9


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def ln_positive(col: str | Column) -> Column:
    """Natural log for x > 0, else null (zero, negative, NaN and null)."""
    c = _c(col)
    return F.when((c > 0) & ~F.isnan(c), F.log(c))


def is_finite(col: str | Column) -> Column:
    """True for a value that is neither null, NaN nor +/-infinity."""
    c = _c(col)
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) < F.lit(float("inf")))


def positive(col: str | Column) -> Column:
    """True for a finite-or-infinite value strictly above 0; NaN is not positive."""
    c = _c(col)
    return (c > 0) & ~F.isnan(c)


def in_billions(col: str | Column) -> Column:
    """Tonnes expressed as billions of tonnes."""
    return _c(col) / F.lit(BILLION)


def bin_by_edges(col: str | Column, edges=LOG_BIN_EDGES) -> Column:
    """1-based bin number for left-closed bins [edges[i], edges[i+1]).

    The last edge may be +inf, in which case infinity falls in the last bin.
    Values below the first edge, NaN and null get no bin.
    """
    c = _c(col)
    expr = None
    for i in range(len(edges) - 1):
        lo, hi = edges[i], edges[i + 1]
        cond = (c >= F.lit(lo)) & (c < F.lit(hi))
        if hi == float("inf"):
            cond = c >= F.lit(lo)
        expr = F.when(cond, F.lit(i + 1)) if expr is None else expr.when(cond, F.lit(i + 1))
    return F.when(~F.isnan(c), expr).cast("int")


def short_number(col: str | Column, digits: int = 1) -> Column:
    """Round half to even and print without a trailing '.0'; null prints NA."""
    rounded = F.bround(_c(col), digits).cast("string")
    return F.coalesce(F.regexp_replace(rounded, r"\.0$", ""), F.lit("NA"))
