"""Totals, rankings with ties and category positions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emiscope.functions.sums import safe_sum


def global_sum(df: DataFrame, value: str, alias: str | None = None) -> DataFrame:
    """One-row total skipping null and NaN; 0.0 for no rows or no values."""
    return df.agg(safe_sum(value).alias(alias or value))


def grouped_sum(df: DataFrame, keys: list[str], value: str,
                alias: str | None = None, count_as: str | None = None) -> DataFrame:
    """The null- and NaN-skipping total for each observed key combination.

    Spark plans a partial aggregate before the shuffle, so a hot key is summed
    map-side and only one partial row per task and key crosses the network.
    """
    aggs = [safe_sum(value).alias(alias or value)]
    if count_as:
        aggs.append(F.count(F.lit(1)).alias(count_as))
    return df.groupBy(*keys).agg(*aggs)


def top_n_with_ties(df: DataFrame, value: str, n: int | None = 10,
                    partition_by: list[str] | None = None,
                    rank_col: str = "rank") -> DataFrame:
    """Rows ranked 1..n by descending ``value``, ties at the cut kept.

    rank is 1 plus the number of rows (in the same partition) with a strictly
    larger value. Null and NaN values are dropped first; ``n=None`` ranks every
    row without a cut. Apply to aggregated rows: the filter on rank lets Spark
    trim each task to its own top rows before the exchange, so the final
    ranking task sees few rows.
    """
    v = F.col(value)
    spec = Window.orderBy(v.desc())
    if partition_by:
        spec = Window.partitionBy(*partition_by).orderBy(v.desc())
    ranked = (df.where(v.isNotNull() & ~F.isnan(v))
                .withColumn(rank_col, F.rank().over(spec).cast("int")))
    return ranked if n is None else ranked.where(F.col(rank_col) <= n)


def positions(df: DataFrame, order: list[Column], alias: str,
              partition_by: list[str] | None = None) -> DataFrame:
    """1-based gapless position of each row in the given order.

    Meant for category tables (types, regions): the window has no partition
    key unless ``partition_by`` is given, so it runs in one task.
    """
    spec = Window.orderBy(*order)
    if partition_by:
        spec = Window.partitionBy(*partition_by).orderBy(*order)
    return df.withColumn(alias, F.row_number().over(spec).cast("int"))


def sort_series(df: DataFrame, keys: list[str]) -> DataFrame:
    """Sort rows by the keys ascending, nulls last (series by key, then by x)."""
    return df.orderBy(*[F.asc_nulls_last(k) for k in keys])
