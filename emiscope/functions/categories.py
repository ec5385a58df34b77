"""Categorical recodes and fixed category orders."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Income groups in their fixed display order, richest first.
INCOME_LEVELS = ("High income", "Upper middle income", "Lower middle income", "Low income")

# Cleaned sector labels folded into one transport type; others keep their label.
TYPE_FOLDS = {
    "Domestic-aviation": "Aviation",
    "International-aviation": "Aviation",
    "Domestic-shipping": "Shipping",
    "International-shipping": "Shipping",
}

# Raw sector spellings of a well-formed delivery.
KNOWN_SECTORS = ("road-transportation", "domestic-aviation", "international-aviation",
                 "domestic-shipping", "international-shipping", "railways", "other-transport")

# Gases a well-formed delivery may carry.
KNOWN_GASES = ("co2", "ch4", "n2o", "co2e_100yr", "co2e_20yr")


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def level_position(col: str | Column, levels=INCOME_LEVELS) -> Column:
    """1-based position of the value among ``levels``; null when unlisted.

    Matching is exact, so other case or spacing gets no position.
    """
    c = _c(col)
    expr = None
    for i, level in enumerate(levels, start=1):
        cond = c == F.lit(level)
        expr = F.when(cond, F.lit(i)) if expr is None else expr.when(cond, F.lit(i))
    return expr.cast("int")


def transport_type(type2: str | Column) -> Column:
    """Fold domestic and international aviation and shipping; pass others through."""
    c = _c(type2)
    expr = None
    for label, folded in TYPE_FOLDS.items():
        cond = c == F.lit(label)
        expr = F.when(cond, F.lit(folded)) if expr is None else expr.when(cond, F.lit(folded))
    return expr.otherwise(c)
