"""Wide/long reshaping and year-over-year changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emiscope.functions.sums import present

DEFAULT_PERIODS = tuple(range(2016, 2024))


def period_label(year: int, prefix: str = "dif") -> str:
    """'dif' plus the last two digits of the year: 2022 -> dif22."""
    return f"{prefix}{year % 100:02d}"


def pivot_wide(df: DataFrame, ids: list[str], column: str, value: str, values: list,
               names: list[str] | None = None) -> DataFrame:
    """One row per ``ids`` and one column per listed ``values`` of ``column``.

    An absent cell is null. A cell with more than one row raises an error.
    The value list is always passed, so building the plan starts no job.
    """
    cell = F.when(F.count(F.lit(1)) > 1,
                  F.raise_error(F.lit("pivot_wide: more than one row in a cell"))
                  ).otherwise(F.first(value)).cast(df.schema[value].dataType)
    wide = df.groupBy(*ids).pivot(column, list(values)).agg(cell)
    if names:
        wide = wide.select(*ids, *[F.col(f"`{v}`").alias(n) for v, n in zip(values, names)])
    return wide


def adjacent_differences(df: DataFrame, ids: list[str], columns: list[str],
                         names: list[str]) -> DataFrame:
    """Replace a run of columns by their differences: names[i] = col[i+1] - col[i]."""
    diffs = [(F.col(f"`{columns[i + 1]}`") - F.col(f"`{columns[i]}`")).alias(names[i])
             for i in range(len(columns) - 1)]
    return df.select(*ids, *diffs)


def unpivot_long(df: DataFrame, ids: list[str], columns: list[str], name: str,
                 value: str) -> DataFrame:
    """Turn a run of columns into (name, value) rows, keeping null values."""
    return df.unpivot(ids, columns, name, value)


def period_totals_wide(df: DataFrame, keys: list[str], period: str, value: str, periods,
                       names: list[str] | None = None) -> DataFrame:
    """One row per group with the total of ``value`` for each listed period.

    A period's total skips null and NaN and is 0 when the group has rows in
    that period whose values are all missing; it is null when the group has
    no row in the period. Every group of ``df`` gets a row, also when none of
    its rows falls in a listed period.

    Plan: a single grouped aggregate with a conditional sum and a presence
    count per period. Partial aggregates run before the one shuffle, so a
    hot group is combined map-side.
    """
    periods = list(periods)
    names = names or [str(p) for p in periods]
    cols = []
    for p, name in zip(periods, names):
        here = F.col(period) == F.lit(p)
        seen = F.count(F.when(here, F.lit(1))) > 0
        total = F.coalesce(F.sum(F.when(here, present(value))), F.lit(0.0))
        cols.append(F.when(seen, total).alias(name))
    if keys:
        return df.groupBy(*keys).agg(*cols)
    whole = df.agg(F.count(F.lit(1)).alias("__rows"), *cols)
    return whole.where(F.col("__rows") > 0).drop("__rows")


def period_change(df: DataFrame, keys: list[str], value: str = "co2", period: str = "year",
                  periods=DEFAULT_PERIODS, label_prefix: str = "dif",
                  out: str = "dif", period_col: str = "period") -> DataFrame:
    """Dense table of changes T(y) - T(y-1) for every group and listed year.

    T(y) is the null- and NaN-skipping total of ``value`` over the group's rows
    of year y (0 when all are missing). A change is null when the group has
    no row in y or y - 1, so a gap nulls both neighbouring changes. Every
    group seen in ``df`` gets every listed period. With no keys the whole
    table is one group.

    Plan: one grouped aggregate to a wide row of yearly totals per group (see
    :func:`period_totals_wide`), a projection of the differences and an
    Expand that lengthens them.
    """
    periods = list(periods)
    years = sorted(set(periods) | {y - 1 for y in periods})
    wide = period_totals_wide(df, keys, period, value, years, [f"__y{y}" for y in years])
    labels = [period_label(y, label_prefix) for y in periods]
    diffs = wide.select(*keys, *[(F.col(f"__y{y}") - F.col(f"__y{y - 1}")).alias(lab)
                                 for y, lab in zip(periods, labels)])
    if not keys:
        diffs = diffs.withColumn("__all", F.lit(1))
    long = unpivot_long(diffs, keys or ["__all"], labels, period_col, out)
    return long.drop("__all") if not keys else long


def previous_period_diff(df: DataFrame, keys: list[str], value: str, period: str = "year",
                         out: str = "dif") -> DataFrame:
    """``value`` minus the value of the same group in period - 1, row by row.

    Uses a range frame of exactly one period back, so a missing previous year
    gives null instead of subtracting across the gap. Apply to one row per
    (keys, period), e.g. aggregated totals.
    """
    spec = Window.orderBy(F.col(period))
    if keys:
        spec = Window.partitionBy(*keys).orderBy(F.col(period))
    prev = F.max(F.col(value)).over(spec.rangeBetween(-1, -1))
    return df.withColumn(out, F.col(value) - prev)
