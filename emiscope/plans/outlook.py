"""What a source's monthly series says beyond its months: lasting changes of level, and the year to come."""

from __future__ import annotations

import datetime as dt
from bisect import insort

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SERIES = ["iso3_country", "source_id"]
FORECAST_START = dt.date(2023, 1, 1)
LEVEL_MONTHS = 24
MIN_RUN = 6
SHIFT_COST = 1.0


def source_forecast(months: DataFrame, start: dt.date = FORECAST_START, level_months: int = LEVEL_MONTHS) -> DataFrame:
    """The twelve months from ``start`` on of every series seen before, beside what was measured.

    ``months`` are measured months (iso3_country, source_id, month, co2). A
    series is expected at the median of the ``level_months`` up to its last month, times
    the usual deviation of the calendar month. How far a series' own deviations can be believed
    is learned from all series: it follows from how well deviations repeat after twelve
    months. Where they are noise the forecast is flat.
    """
    past = months.where(F.col("month") < F.lit(start))
    newest = F.max("month").over(Window.partitionBy(*SERIES))
    level = (past.withColumn("__from", F.add_months(newest, -level_months)).where("month > __from")
             .groupBy(*SERIES).agg(F.median("co2").alias("level")))
    yearly = F.avg("co2").over(Window.partitionBy(*SERIES, F.year("month")))
    off = past.select(*SERIES, F.month("month").alias("of_year"), (F.year("month") * 12 + F.month("month")).alias("at"),
                      F.when(yearly > 0, F.col("co2") / yearly - 1).alias("off")).where("off is not null")
    year_before = F.max("off").over(Window.partitionBy(*SERIES).orderBy("at").rangeBetween(-12, -12))
    repeats = off.withColumn("before", year_before).agg(F.corr("off", "before")).first()[0]
    trust = min(max(repeats or 0.0, 0.0), 1.0) if repeats == repeats else 0.0
    seen = F.count(F.lit(1))
    usual = off.groupBy(*SERIES, "of_year").agg(
        (F.avg("off") * seen * trust / (1 + (seen - 1) * trust)).alias("usual"))
    ahead = level.select(*SERIES, "level", F.explode(F.sequence(F.lit(0), F.lit(11))).alias("__step")).select(
        *SERIES, "level", F.add_months(F.lit(start), F.col("__step")).alias("month")).withColumn("of_year", F.month("month"))
    measured = months.select(*SERIES, "month", F.col("co2").alias("measured"))
    return (ahead.join(usual, [*SERIES, "of_year"], "left").join(measured, [*SERIES, "month"], "left")
            .select(*SERIES, "month", (F.col("level") * (1 + F.coalesce("usual", F.lit(0.0)))).alias("forecast"), "measured"))


def level_starts(values: np.ndarray, min_run: int = MIN_RUN, shift_cost: float = SHIFT_COST) -> list[int]:
    """Where the levels of one series begin, in the division with the least cost.

    A level costs ``shift_cost`` plus the distances of its values from their
    median, and holds at least ``min_run`` values. The best division up to each place
    follows from the best ones up to the places before it.
    """
    n = len(values)
    if n < 2 * min_run:
        return [0]
    best, cut = np.full(n + 1, np.inf), np.zeros(n + 1, int)
    best[0] = 0.0
    for start in range(n - min_run + 1):
        if best[start] == np.inf:
            continue
        level: list[float] = []
        for end, value in enumerate(values[start:].tolist(), start + 1):
            insort(level, value)
            if end - start >= min_run:
                half = len(level) // 2
                cost = best[start] + shift_cost + sum(level[-half:]) - sum(level[:half])
                if cost < best[end]:
                    best[end], cut[end] = cost, start
    starts = [int(cut[n])]
    while starts[-1]:
        starts.append(int(cut[starts[-1]]))
    return starts[::-1]


def source_level_shifts(months: DataFrame, min_run: int = MIN_RUN, shift_cost: float = SHIFT_COST) -> DataFrame:
    """The lasting levels of every series: one row per level, with the level before it.

    ``months`` are measured months; only positive ones count. Levels are told by the logarithm, so
    a source's size doesn't matter. See :func:`level_starts` for what
    makes a level. A series has at most one value per month, so it fits in one row.
    """
    series = (months.where(F.col("co2") > 0).groupBy(*SERIES)
              .agg(F.array_sort(F.collect_list(F.struct("month", "co2"))).alias("rows"))
              .select(*SERIES, "rows.month", "rows.co2"))

    def levels(batches):
        for batch in batches:
            found = []
            for country, source, month, co2 in batch.itertuples(index=False):
                starts = level_starts(np.log(co2), min_run, shift_cost)
                before = None
                for first, end in zip(starts, [*starts[1:], len(co2)]):
                    typical = float(np.sort(co2[first:end])[(end - first - 1) // 2])
                    found.append((country, source, month[first], month[end - 1], end - first, typical, before))
                    before = typical
            yield pd.DataFrame(found, columns=names)

    schema = ("iso3_country string, source_id long, first_month date, last_month date, n_months long, co2 double, "
              "previous_co2 double")
    names = [c.split()[0] for c in schema.split(", ")]
    return series.mapInPandas(levels, schema)
