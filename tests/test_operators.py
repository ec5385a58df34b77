"""Generic operators against hand-computed or brute-force results."""

import math
import random

import numpy as np
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from emiscope.operators import (approx_quantiles, box_outliers, box_stats, broadcast_if_small,
                                exact_quantiles, natural_inner_join, period_change,
                                pivot_wide, previous_period_diff, top_n_with_ties,
                                unpivot_long)


def test_top_n_keeps_ties_and_drops_missing(spark):
    df = spark.createDataFrame([(k, v) for k, v in
                                zip("abcdef", [9.0, 7.0, 7.0, 1.0, None, float("nan")])],
                               "k string, v double")
    rows = top_n_with_ties(df, "v", 2).orderBy("rank", "k").collect()
    assert [(r.k, r.v, r.rank) for r in rows] == [("a", 9.0, 1), ("b", 7.0, 2), ("c", 7.0, 2)]


def test_top_n_per_partition(spark):
    df = spark.createDataFrame([("x", "a", 3.0), ("x", "b", 2.0), ("y", "c", 1.0), ("y", "d", 1.0)],
                               "p string, k string, v double")
    rows = top_n_with_ties(df, "v", 1, partition_by=["p"]).orderBy("k").collect()
    assert [r.k for r in rows] == ["a", "c", "d"]


def test_period_change_nulls_both_sides_of_a_gap(spark):
    df = spark.createDataFrame([("g", 2015, 10.0), ("g", 2016, 15.0), ("g", 2018, 12.0),
                                ("g", 2019, 9.0)], "k string, year int, co2 double")
    rows = period_change(df, ["k"], periods=range(2016, 2020)).orderBy("period").collect()
    assert [(r.period, r.dif) for r in rows] == [("dif16", 5.0), ("dif17", None),
                                                 ("dif18", None), ("dif19", -3.0)]


def test_period_change_all_missing_is_zero_and_absent_is_null(spark):
    df = spark.createDataFrame([("g", 2015, None), ("g", 2016, 5.0), ("h", 2030, 1.0)],
                               "k string, year int, co2 double")
    rows = period_change(df, ["k"], periods=[2016, 2017]).orderBy("k", "period").collect()
    assert [(r.k, r.period, r.dif) for r in rows] == [
        ("g", "dif16", 5.0), ("g", "dif17", None), ("h", "dif16", None), ("h", "dif17", None)]


def test_period_change_without_keys(spark):
    df = spark.createDataFrame([(2015, 1.0), (2016, 4.0), (2016, 2.0)], "year int, co2 double")
    rows = period_change(df, [], periods=[2016]).collect()
    assert [(r.period, r.dif) for r in rows] == [("dif16", 5.0)]


def test_pivot_rejects_a_duplicate_cell(spark):
    df = spark.createDataFrame([("a", 2015, 1.0), ("a", 2015, 2.0)], "k string, year int, v double")
    with pytest.raises(Exception):
        pivot_wide(df, ["k"], "year", "v", [2015]).collect()
    ok = pivot_wide(df.limit(1), ["k"], "year", "v", [2015, 2016], ["y15", "y16"])
    assert ok.collect()[0].asDict() == {"k": "a", "y15": 1.0, "y16": None}


def test_unpivot_keeps_nulls(spark):
    df = spark.createDataFrame([("a", 1.0, None)], "k string, p double, q double")
    rows = unpivot_long(df, ["k"], ["p", "q"], "name", "value").orderBy("name").collect()
    assert [(r.name, r.value) for r in rows] == [("p", 1.0), ("q", None)]


def test_previous_period_diff_uses_the_calendar_year(spark):
    df = spark.createDataFrame([("r", 2020, 80.0), ("r", 2022, 200.0), ("s", 2021, 5.0)],
                               "k string, year int, v double")
    rows = previous_period_diff(df, ["k"], "v").orderBy("k", "year").collect()
    assert [r.dif for r in rows] == [None, None, None]
    df2 = spark.createDataFrame([("r", 2021, 1.0), ("r", 2022, 4.0)], "k string, year int, v double")
    assert [r.dif for r in previous_period_diff(df2, ["k"], "v").orderBy("year").collect()] == [None, 3.0]


def test_null_safe_natural_join_matches_null_keys(spark):
    a = spark.createDataFrame([("A", 1), (None, 2)], "k string, x int")
    b = spark.createDataFrame([("A", 10), (None, 20)], "k string, y int")
    assert natural_inner_join(a, b, null_safe=True).count() == 2
    assert natural_inner_join(a, b).count() == 1
    assert natural_inner_join(a, b, null_safe=True).columns == ["k", "x", "y"]
    with pytest.raises(ValueError):
        natural_inner_join(a.select("x"), b.select("y"))


def type7(values, p):
    return float(np.quantile(np.asarray(values, dtype=float), p, method="linear"))


def test_exact_quantiles_match_brute_force_with_a_hot_group(spark):
    rng = random.Random(7)
    rows = []
    # one group holds most rows, with many repeated values
    rows += [("hot", float(rng.randint(0, 300))) for _ in range(6000)]
    rows += [("mid", rng.gauss(10, 3)) for _ in range(500)]
    rows += [("one", 4.0), ("two", 1.0), ("two", 2.0)]
    rows += [("hot", None), ("mid", float("nan"))]
    df = spark.createDataFrame(rows, "g string, v double").repartition(5)
    probs = (0.0, 0.1, 0.25, 0.5, 0.75, 0.9, 1.0)
    for limit in (None, 10 ** 6):
        got = {r.g: r for r in exact_quantiles(df, ["g"], "v", probs, num_ranges=16).collect()}
        for g in ("hot", "mid", "one", "two"):
            vals = [v for k, v in rows if k == g and v is not None and v == v]
            assert got[g].n == len(vals)
            for i, p in enumerate(probs):
                assert got[g][f"q_{i}"] == pytest.approx(type7(vals, p), rel=1e-12, abs=1e-12)


def test_exact_quantiles_do_not_depend_on_partitioning(spark):
    rng = random.Random(3)
    rows = [(rng.choice("ab"), rng.random()) for _ in range(2000)]
    df = spark.createDataFrame(rows, "g string, v double")
    one = sorted(tuple(r) for r in exact_quantiles(df.coalesce(1), ["g"], "v", num_ranges=1).collect())
    many = sorted(tuple(r) for r in exact_quantiles(df.repartition(8), ["g"], "v", num_ranges=8).collect())
    small = sorted(tuple(r) for r in exact_quantiles(df.repartition(3), ["g"], "v").collect())
    assert one == many
    assert [r[:2] for r in small] == [r[:2] for r in one]
    for a, b in zip(small, one):
        assert a[2:] == pytest.approx(b[2:], rel=1e-12)


def test_quantiles_of_repeated_infinities(spark):
    inf = float("inf")
    df = spark.createDataFrame([(v,) for v in (1.0, inf, inf, inf)], "v double")
    assert exact_quantiles(df, [], "v", (0.5, 1.0)).first()[1:] == (inf, inf)


def test_box_stats_hand_examples(spark):
    rows = [("a", float(v)) for v in [1, 2, 3, 4, 5, 100]] + [("b", float(v)) for v in [0, 0, 0, 100]]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r.g: r for r in box_stats(df, ["g"], "v").collect()}
    a, b = got["a"], got["b"]
    assert (a.q1, a.median, a.q3) == (2.25, 3.5, 4.75)
    assert (a.whisker_low, a.whisker_high, a.n_outliers, a.n) == (1.0, 5.0, 1, 6)
    assert (b.q1, b.median, b.q3) == (0.0, 0.0, 25.0)
    assert (b.whisker_low, b.whisker_high, b.n_outliers) == (0.0, 25.0, 1)


def test_a_value_on_a_fence_is_inside(spark):
    # q1 = 1, q3 = 2, fences -0.5 and 3.5
    rows = [("a", v) for v in [1.0, 1.0, 2.0, 2.0, 3.5, -0.5]]
    df = spark.createDataFrame(rows, "g string, v double")
    st = box_stats(df, ["g"], "v").first()
    flags = box_outliers(df, ["g"], "v").collect()
    assert st.n_outliers == 0 and not any(r.is_outlier for r in flags)


def test_box_outliers_count_equals_box_stats(spark):
    rng = random.Random(11)
    rows = [(rng.choice("xyz"), rng.lognormvariate(0, 1.5)) for _ in range(3000)]
    df = spark.createDataFrame(rows, "g string, v double")
    stats = {r.g: r.n_outliers for r in box_stats(df, ["g"], "v").collect()}
    flagged = box_outliers(df, ["g"], "v").where("is_outlier").groupBy("g").count().collect()
    assert {r.g: r["count"] for r in flagged} == {g: n for g, n in stats.items() if n}


def test_approx_quantiles_stay_within_the_rank_error(spark):
    rng = random.Random(5)
    vals = [rng.random() * 100 for _ in range(5000)]
    df = spark.createDataFrame([("g", v) for v in vals], "g string, v double")
    row = approx_quantiles(df, ["g"], "v", accuracy=10000).first()
    s = sorted(vals)
    n = len(s)
    for i, p in enumerate((0.25, 0.5, 0.75)):
        q = row[f"q_{i}"]
        assert q in set(vals)
        rank = s.index(q) + 1
        assert abs(rank - p * n) <= 0.01 * n + 1


def test_order_by_statistic_sorts_categories_by_median(spark):
    from emiscope.operators import order_by_statistic
    rows = [("b", 1.0), ("b", 9.0), ("b", 2.0), ("a", 5.0), ("c", None), ("d", 2.0)]
    df = spark.createDataFrame(rows, "k string, v double")
    got = [(r.k, r.median, r.position) for r in order_by_statistic(df, "k", "v").orderBy("position").collect()]
    assert got == [("b", 2.0, 1), ("d", 2.0, 2), ("a", 5.0, 3), ("c", None, 4)]


def test_left_join_lookup_reattaches_attributes(spark):
    from emiscope.operators import left_join_lookup
    totals = spark.createDataFrame([("A", 3.0), ("B", 1.0), (None, 2.0)], "k string, s double")
    facts = spark.createDataFrame([("A", "x"), ("A", "x"), ("B", "y"), (None, "z")],
                                  "k string, attr string")
    got = sorted(tuple(r) for r in left_join_lookup(totals, facts, ["k"], ["attr"]).collect()
                 if r.k is not None)
    assert got == [("A", 3.0, "x"), ("B", 1.0, "y")]
    nulls = [r.attr for r in left_join_lookup(totals, facts, ["k"], ["attr"]).collect() if r.k is None]
    assert nulls == ["z"]


def test_sort_series_puts_nulls_last(spark):
    from emiscope.operators import sort_series
    df = spark.createDataFrame([("b", 2), (None, 1), ("a", 3)], "k string, x int")
    assert [r.k for r in sort_series(df, ["k"]).collect()] == ["a", "b", None]


def brute_force_changes(rows, periods):
    """T(y) - T(y-1) per group, from plain Python: null if either year has no row."""
    totals: dict = {}
    for g, y, v in rows:
        seen = totals.setdefault(g, {})
        present = v is not None and not math.isnan(v)
        seen[y] = seen.get(y, 0.0) + (v if present else 0.0)
    out = {}
    for g, by_year in totals.items():
        for p in periods:
            if p in by_year and p - 1 in by_year:
                out[(g, f"dif{p % 100:02d}")] = by_year[p] - by_year[p - 1]
            else:
                out[(g, f"dif{p % 100:02d}")] = None
    return out


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.sampled_from(["a", "b", "c", None]),
                          st.integers(min_value=2013, max_value=2024),
                          st.one_of(st.none(), st.just(float("nan")),
                                    st.floats(min_value=-1e6, max_value=1e6))),
                min_size=1, max_size=40))
def test_period_change_matches_brute_force(spark, rows):
    periods = list(range(2016, 2024))
    df = spark.createDataFrame(rows, "g string, year int, co2 double")
    got = {(r.g, r.period): r.dif for r in period_change(df, ["g"], periods=periods).collect()}
    want = brute_force_changes(rows, periods)
    assert set(got) == set(want)
    for key, value in want.items():
        if value is None:
            assert got[key] is None, key
        else:
            assert got[key] == pytest.approx(value, rel=1e-9, abs=1e-6), key


def test_a_table_that_grew_in_place_is_no_longer_broadcast(spark, scratch):
    small = spark.range(5).coalesce(1)
    small.write.parquet(f"{scratch}/t")
    table = lambda: spark.read.parquet(f"{scratch}/t")
    df = table()
    assert broadcast_if_small(df, 10) is not df
    spark.range(50).write.mode("overwrite").parquet(f"{scratch}/t")
    df = table()
    assert broadcast_if_small(df, 10) is df
