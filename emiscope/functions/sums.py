"""Null- and NaN-skipping aggregates.

A measure total skips missing values (null and NaN) and is 0 for a group whose
values are all missing, including an empty global total. Plain ``F.sum`` gives
null for all-null input and lets one NaN poison the total.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def present(col: str | Column) -> Column:
    """The value itself, or null when it is NaN."""
    c = F.col(col) if isinstance(col, str) else col
    return F.nanvl(c, F.lit(None).cast("double"))


def safe_sum(col: str | Column) -> Column:
    """Sum that skips null and NaN; an all-missing or empty group gives 0.0."""
    return F.coalesce(F.sum(present(col)), F.lit(0.0))


def partial_sum(col: str | Column) -> Column:
    """Sum that skips null and NaN but stays null when nothing was present.

    Used where partial totals are merged later (streaming state, incremental
    merges), so that 'no value yet' is kept apart from 'a total of 0'.
    """
    return F.sum(present(col))
