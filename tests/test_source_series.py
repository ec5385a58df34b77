"""Series of single sources: typical quantities, gaps and earlier publications, on made-up lines."""

import datetime as dt
import math
import random
import statistics

import pytest

from emiscope.operators.quantiles import lower_median
from emiscope.plans import series as S
from emiscope.plans.revisions import totals_as_published
from emiscope.sources.schemas import EMISSION_FIELDS, EMISSION_SCHEMA

NAN, INF = float("nan"), float("inf")
UTC = dt.timezone.utc


def line(source=1, month="2020-01", q=1.0, published="2021-01-01", code="QAA", gas="co2", grain="month"):
    year, m = map(int, month.split("-"))
    start = dt.datetime(year, m, 1, tzinfo=UTC)
    day = dt.datetime.fromisoformat(published).replace(tzinfo=UTC)
    return (code, start, start, "road-transportation", gas, q, "tonnes", grain, source, day, day, "x_country_emissions.csv")


def lines(spark, rows):
    return spark.createDataFrame(rows, EMISSION_SCHEMA).repartition(3)


@pytest.mark.parametrize("ranges", [1, 7])
def test_lower_median_of_small_and_hot_groups(spark, ranges):
    rng = random.Random(5)
    groups = {1: [rng.choice([1.5, 2.5, rng.random()]) for _ in range(4000)], 2: [3.0], 3: [2.0, 1.0],
              4: [-INF, 0.0, INF], **{k: [rng.random() for _ in range(k % 9 + 1)] for k in range(10, 60)}}
    rows = [(k, v) for k, vs in groups.items() for v in vs] + [(1, None), (1, NAN), (99, None)]
    df = spark.createDataFrame(rows, "k int, v double")
    got = {r.k: r.median for r in lower_median(df, ["k"], "v", num_ranges=ranges).collect()}
    assert got == {k: statistics.median_low(vs) for k, vs in groups.items()}


def test_lines_out_of_scale_are_marked_and_no_line_is_lost(spark):
    rows = [line(1, q=q) for q in (1.0, 2.0, 3.0, 2001.0, 2001.0, 2000.0, 0.0, -9e9, None, NAN, INF)]
    rows += [line(2, q=1e12), line(3, q=1.0), line(3, q=1e9), line(3, q=5.0, gas="ch4"), line(4, q=None)]
    got = S.with_typical_quantity(lines(spark, rows), factor=800.0)
    assert got.columns == [*EMISSION_FIELDS, "typical", "ratio"] and got.count() == len(rows)
    marked = sorted((r.source_id, r.emissions_quantity, r.typical, r.ratio) for r in got.where("typical IS NOT NULL").collect())
    # the middle of 1, 2, 3, 2000, 2001, 2001 is 3: nothing there is over 800 times larger
    assert marked == [(3, 1e9, 1.0, 1e9)]
    lower = S.with_typical_quantity(lines(spark, rows), factor=600.0).where("typical IS NOT NULL").collect()
    assert sorted(r.emissions_quantity for r in lower) == [2000.0, 2001.0, 2001.0, 1e9]
    assert S.with_typical_quantity(lines(spark, []), 10.0).count() == 0


def test_missing_months_lie_on_the_line_between_their_neighbours(spark):
    rows = [line(1, "2020-11", 10.0), line(1, "2020-11", 2.0, code="QBB"), line(1, "2021-03", 50.0), line(1, "2021-01", NAN),
            line(1, "2021-04", 7.0), line(1, "2021-04", -3.0, published="2022-01-01"),  # a newer version counts
            line(1, "2021-06", None), line(1, "2020-12", 99.0, gas="CO2"), line(1, "2020-12", 99.0, grain="year"),
            line(2, "2020-01", None), line(3, "2020-01", 4.0, code=None)]
    got = {(r.iso3_country, r.source_id, str(r.month)): (r.co2, r.estimated)
           for r in S.complete_monthly_series(lines(spark, rows)).collect()}
    assert got == {("QBB", 1, "2020-11-01"): (2.0, False), ("QAA", 1, "2020-11-01"): (10.0, False),
                   ("QAA", 1, "2020-12-01"): (20.0, True), ("QAA", 1, "2021-01-01"): (30.0, True),
                   ("QAA", 1, "2021-02-01"): (40.0, True), ("QAA", 1, "2021-03-01"): (50.0, False),
                   ("QAA", 1, "2021-04-01"): (-3.0, False)}


def published(spark, rows):
    dimension = spark.createDataFrame([("QAA",), ("QBB",)], "country_code string")
    got = totals_as_published(lines(spark, rows), dimension).collect()
    return sorted(((r.country_code, r.year, str(r.published_on), r.co2, r.previous_co2) for r in got), key=str)


def test_totals_follow_publications_and_leave_nothing_of_what_was_taken_back(spark):
    rows = [line(1, q=0.1), line(2, q=0.2), line(1, q=1e17, published="2021-02-01"), line(3, q=0.3, published="2021-02-01"),
            line(1, q=None, published="2021-03-01"), line(2, q=NAN, published="2021-04-01"),
            line(3, q=0.3, published="2021-04-01"), line(3, q=None, published="2021-05-01"),
            line(4, q=5.0, code="QXX"), line(5, q=5.0, gas="ch4")]
    expected = [("QAA", 2020, "2021-01-01", 0.1 + 0.2, None), ("QAA", 2020, "2021-02-01", 1e17, 0.3),
                ("QAA", 2020, "2021-03-01", 0.5, 1e17), ("QAA", 2020, "2021-04-01", 0.3, 0.5),
                ("QAA", 2020, "2021-05-01", 0.0, 0.3)]
    for given in (rows, rows + rows, rows[::-1]):
        for got, want in zip(published(spark, given), expected, strict=True):
            assert got[:3] == want[:3]
            assert math.isclose(got[3], want[3]) and (got[4] == want[4] or math.isclose(got[4], want[4])), (got, want)


def test_infinite_quantities_can_be_taken_back(spark):
    rows = [line(1, q=2.0), line(2, q=INF, published="2021-02-01"), line(2, q=1.0, published="2021-03-01")]
    assert [r[3] for r in published(spark, rows)] == [2.0, INF, 3.0]
