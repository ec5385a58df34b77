"""Exact and approximate quantiles per group, and box-plot statistics.

Spark's exact ``percentile`` aggregate merges every distinct value of a group
in one task, which fails when one group holds a large share of the rows. The
exact operator here never gathers a group: it counts repeated values map-side,
range-partitions the (group, value) pairs across many tasks, computes running
counts inside each range, adds the counts of earlier ranges from a small
per-range table and keeps only the rows whose rank interval covers a target
order statistic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emiscope.operators.joins import stored_aggregate
from emiscope.session import checkpoint_root

QUARTILES = (0.25, 0.5, 0.75)


def _join_on_keys(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner",
                  extra=None) -> DataFrame:
    """Null-safe equi-join on ``keys``, keeping the left copy of each key."""
    r = right.select(*[F.col(c).alias(f"__k_{c}") if c in keys else F.col(c)
                       for c in right.columns])
    cond = F.lit(True)
    for k in keys:
        cond = cond & left[k].eqNullSafe(r[f"__k_{k}"])
    if extra is not None:
        cond = cond & extra
    return left.join(r, cond, how).drop(*[f"__k_{k}" for k in keys])


def value_counts(df: DataFrame, keys: list[str], value: str) -> DataFrame:
    """(keys, v, w): each distinct non-missing value of a group with its count."""
    v = F.col(value)
    return (df.where(v.isNotNull() & ~F.isnan(v))
              .groupBy(*keys, v.alias("v"))
              .agg(F.count(F.lit(1)).alias("w")))


def ranged_counts(df: DataFrame, keys: list[str], value: str,
                  num_ranges: int | None = None) -> DataFrame:
    """Value counts range-partitioned by (keys, v), tagged with their range.

    The result is checkpointed so that every later use sees the same ranges;
    recomputing a range partitioning may pick other boundaries.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    n_ranges = num_ranges or int(spark.conf.get("spark.sql.shuffle.partitions"))
    counted = value_counts(df, keys, value)
    ranged = (counted.repartitionByRange(n_ranges, *[F.col(k) for k in keys], F.col("v"))
                     .withColumn("range_id", F.spark_partition_id()))
    return ranged.checkpoint(eager=True)


def _order_statistics(ranged: DataFrame, keys: list[str], probs) -> DataFrame:
    """(keys, n, q_0 .. q_k) with linear interpolation at 1 + p (n - 1)."""
    # at most one row per range and group
    range_totals = stored_aggregate(ranged.groupBy("range_id", *keys).agg(F.sum("w").alias("range_w")))
    before = (Window.partitionBy(*keys).orderBy("range_id")
              .rowsBetween(Window.unboundedPreceding, -1))
    offsets = range_totals.withColumn(
        "offset", F.coalesce(F.sum("range_w").over(before), F.lit(0)))
    sizes = range_totals.groupBy(*keys).agg(F.sum("range_w").alias("n"))

    prob_rows = F.array(*[F.struct(F.lit(i).alias("__qi"), F.lit(float(p)).alias("__prob"))
                          for i, p in enumerate(probs)])
    targets = (sizes.select(*keys, "n", F.inline(prob_rows))
                    .withColumn("__at", F.lit(1.0) + F.col("__prob") * (F.col("n") - 1))
                    .withColumn("k_lo", F.floor("__at").cast("long"))
                    .withColumn("k_hi", F.ceil("__at").cast("long"))
                    .withColumn("__frac", F.col("__at") - F.col("k_lo")))
    wanted = targets.select(*keys, "__qi", F.explode(F.array("k_lo", "k_hi")).alias("__rank")).distinct()

    inside = (Window.partitionBy("range_id", *keys).orderBy("v")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    running = ranged.withColumn("cum_local", F.sum("w").over(inside))
    located = _join_on_keys(running, offsets.drop("range_w"), ["range_id", *keys])
    located = (located.withColumn("cum_end", F.col("offset") + F.col("cum_local"))
                      .withColumn("cum_begin", F.col("cum_end") - F.col("w")))
    hits = _join_on_keys(located.select(*keys, "v", "cum_begin", "cum_end"), wanted, keys)
    hits = hits.where((F.col("__rank") > F.col("cum_begin")) & (F.col("__rank") <= F.col("cum_end")))
    picked = hits.select(*keys, "__qi", "__rank", "v")

    lo = picked.select(*keys, "__qi", F.col("__rank").alias("k_lo"), F.col("v").alias("v_lo"))
    hi = picked.select(*keys, "__qi", F.col("__rank").alias("k_hi"), F.col("v").alias("v_hi"))
    q = _join_on_keys(targets, lo, [*keys, "__qi", "k_lo"])
    q = _join_on_keys(q, hi, [*keys, "__qi", "k_hi"])
    # equal neighbours give their own value, also where a difference of infinities is undefined
    between = F.col("v_lo") + F.col("__frac") * (F.col("v_hi") - F.col("v_lo"))
    q = q.withColumn("q", F.when(F.col("v_lo") == F.col("v_hi"), F.col("v_lo")).otherwise(between))
    wide = q.groupBy(*keys, "n").pivot("__qi", list(range(len(probs)))).agg(F.first("q"))
    return wide.select(*keys, "n", *[F.col(str(i)).alias(f"q_{i}") for i in range(len(probs))])


def exact_quantiles(df: DataFrame, keys: list[str], value: str, probs=QUARTILES,
                    num_ranges: int | None = None) -> DataFrame:
    """Exact quantiles per group, interpolated linearly between order statistics.

    Returns (keys, n, q_0, ..., q_k) where q_i is the ``probs[i]`` quantile at
    position 1 + p (n - 1) (Hyndman and Fan type 7) of the group's non-null,
    non-NaN values. Groups without values have no row. Groups of any size go
    the same way: their values are spread over many tasks by range, which
    needs a checkpoint folder on the session.
    """
    return _order_statistics(ranged_counts(df, keys, value, num_ranges), keys, probs)


def lower_median(df: DataFrame, keys: list[str], value: str, alias: str = "median",
                 num_ranges: int | None = None) -> DataFrame:
    """The middle non-missing value of each group; of two middle ones, the smaller.

    For any number of groups of any size. A group lies in few of the value ranges,
    so its middle is found from one count per range, and only that range's
    values are put in order. ``keys`` must not be null.
    """
    ranged = ranged_counts(df, keys, value, num_ranges)
    by_range = Window.partitionBy(*keys).orderBy("range_id")
    counts = ranged.groupBy("range_id", *keys).agg(F.sum("w").alias("range_w")).select(
        "range_id", *keys, F.sum("range_w").over(by_range).alias("__end"), "range_w",
        F.sum("range_w").over(Window.partitionBy(*keys)).alias("__n"))
    middle = F.ceil(F.col("__n") / 2) - (F.col("__end") - F.col("range_w"))
    wanted = counts.select("range_id", *keys, middle.alias("__rank"), "range_w").where(
        F.col("__rank").between(1, F.col("range_w")))
    inside = ranged.join(wanted, ["range_id", *keys])
    upto = F.sum("w").over(Window.partitionBy("range_id", *keys).orderBy("v"))
    placed = inside.withColumn("__upto", upto)
    hit = (F.col("__rank") <= F.col("__upto")) & (F.col("__rank") > F.col("__upto") - F.col("w"))
    return placed.where(hit).select(*keys, F.col("v").alias(alias))


def group_median(df: DataFrame, keys: list[str], value: str, alias: str = "median",
                 accuracy: int | None = None) -> DataFrame:
    """Median of the non-missing values per group: exact, or a sketch with ``accuracy``."""
    if accuracy is None:
        q = exact_quantiles(df, keys, value, probs=(0.5,))
    else:
        q = approx_quantiles(df, keys, value, probs=(0.5,), accuracy=accuracy)
    return q.select(*keys, F.col("q_0").alias(alias))


def order_by_statistic(df: DataFrame, key: str, value: str, position: str = "position",
                       accuracy: int | None = None) -> DataFrame:
    """1-based position of each category by ascending median of ``value``.

    Categories whose values are all missing come last; ties go by the
    category label. Returns (key, median, position) for every category of df.
    """
    from emiscope.operators.aggregate import positions

    cats = df.select(key).distinct()
    med = group_median(df, [key], value, accuracy=accuracy)
    joined = _join_on_keys(cats, med, [key], how="left")
    return positions(joined, [F.col("median").asc_nulls_last(), F.col(key).asc_nulls_last()],
                     position)


def approx_quantiles(df: DataFrame, keys: list[str], value: str, probs=QUARTILES,
                     accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles per group from mergeable sketches.

    Each returned value is a value of the group whose rank is within about
    n / accuracy of p n. Returns (keys, n, q_0, ..., q_k); n is exact.
    """
    v = F.col(value)
    qs = F.percentile_approx(v, list(probs), accuracy)
    agg = (df.where(v.isNotNull() & ~F.isnan(v))
             .groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), qs.alias("__qs")))
    return agg.select(*keys, "n", *[F.col("__qs")[i].alias(f"q_{i}") for i in range(len(probs))])


def box_stats(df: DataFrame, keys: list[str], value: str, whisker: float = 1.5,
              accuracy: int | None = None, num_ranges: int | None = None) -> DataFrame:
    """Box-plot statistics per group.

    Returns (keys, n, whisker_low, q1, median, q3, whisker_high, n_outliers).
    Fences are q1 - whisker * IQR and q3 + whisker * IQR; a value on a fence is
    inside. whisker_low is least(q1, smallest inside value) and whisker_high
    greatest(q3, largest inside value). Quartiles are exact unless
    ``accuracy`` is given, which switches to sketches.
    """
    if accuracy is None:
        return box_stats_of_counts(ranged_counts(df, keys, value, num_ranges), keys, whisker)
    quart = approx_quantiles(df, keys, value, QUARTILES, accuracy)
    return _box(value_counts(df, keys, value), quart, keys, whisker)


def median_of_counts(ranged: DataFrame, keys: list[str], alias: str = "median") -> DataFrame:
    """Exact median per group of stored :func:`ranged_counts`."""
    return _order_statistics(ranged, keys, (0.5,)).select(*keys, F.col("q_0").alias(alias))


def box_stats_of_counts(ranged: DataFrame, keys: list[str], whisker: float = 1.5) -> DataFrame:
    """:func:`box_stats` from stored :func:`ranged_counts`, without reading the rows again.

    The values may have been changed by a function that keeps their order.
    """
    return _box(ranged.select(*keys, "v", "w"), _order_statistics(ranged, keys, QUARTILES), keys, whisker)


def quartiles(df: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Exact (keys, q1, q3), all that fences need."""
    return exact_quantiles(df, keys, value, (0.25, 0.75)).select(
        *keys, F.col("q_0").alias("q1"), F.col("q_1").alias("q3"))


def _box(pairs: DataFrame, quart: DataFrame, keys: list[str], whisker: float) -> DataFrame:
    """Box statistics from value counts (keys, v, w) and quartiles (keys, n, q_0, q_1, q_2)."""
    quart = (quart.withColumnRenamed("q_0", "q1").withColumnRenamed("q_1", "median")
                  .withColumnRenamed("q_2", "q3"))
    # one row per group: small enough to broadcast, so that the values are not
    # shuffled by group (a hot group would land in one task)
    quart = stored_aggregate(quart)
    iqr = F.col("q3") - F.col("q1")
    fences = (quart.withColumn("fence_low", F.col("q1") - F.lit(whisker) * iqr)
                   .withColumn("fence_high", F.col("q3") + F.lit(whisker) * iqr)
                   .select(*keys, "fence_low", "fence_high"))
    joined = _join_on_keys(pairs, fences, keys)
    inside = F.col("v").between(F.col("fence_low"), F.col("fence_high"))
    reach = joined.groupBy(*keys).agg(
        F.min(F.when(inside, F.col("v"))).alias("inside_low"),
        F.max(F.when(inside, F.col("v"))).alias("inside_high"),
        F.coalesce(F.sum(F.when(~inside, F.col("w"))), F.lit(0)).cast("long").alias("n_outliers"))
    return _join_on_keys(reach, quart, keys).select(
        *keys, F.col("n").cast("long").alias("n"),
        F.least("q1", "inside_low").alias("whisker_low"), "q1", "median", "q3",
        F.greatest("q3", "inside_high").alias("whisker_high"), "n_outliers")


def box_outliers(df: DataFrame, keys: list[str], value: str, whisker: float = 1.5,
                 stats: DataFrame | None = None, flag: str = "is_outlier") -> DataFrame:
    """Every row of ``df`` with a flag for lying outside its group's fences.

    Rows whose value is null or NaN are kept with a null flag. ``stats`` may
    pass precomputed ``box_stats`` (it must hold q1 and q3 per group).
    """
    st = stats if stats is not None else quartiles(df, keys, value)
    iqr = F.col("q3") - F.col("q1")
    fences = st.select(*keys, (F.col("q1") - F.lit(whisker) * iqr).alias("__lo"),
                       (F.col("q3") + F.lit(whisker) * iqr).alias("__hi"))
    joined = _join_on_keys(df, stored_aggregate(fences), keys, how="left")
    v = F.col(value)
    flagged = joined.withColumn(
        flag, F.when(v.isNotNull() & ~F.isnan(v), ~v.between(F.col("__lo"), F.col("__hi"))))
    return flagged.drop("__lo", "__hi")
