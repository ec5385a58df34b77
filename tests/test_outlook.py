"""Forecasts, level shifts, seasons, inequality, grids and peers, on made-up series and by brute force."""

import datetime as dt
import itertools
import json
import math
import random
import statistics

import numpy as np
import pytest

from emiscope import jobs
from emiscope.functions.geometry import EARTH_RADIUS_KM
from emiscope.plans import indicators, outlook
from emiscope.plans.grid import gridded_emissions, outline_cells
from emiscope.plans.peers import country_peer_groups, group_profiles
from emiscope.plans.series import seasonally_adjusted

MONTHS = "iso3_country string, source_id long, month date, co2 double"


def month(k: int) -> dt.date:
    return dt.date(2015 + k // 12, k % 12 + 1, 1)


def best_cost(values, min_run, shift_cost):
    """The least cost over every division into levels."""
    def cost(part):
        middle = statistics.median(part)
        return shift_cost + sum(abs(v - middle) for v in part)
    n = len(values)
    divisions = (c for k in range(n // min_run) for c in itertools.combinations(range(min_run, n), k))
    return min(sum(cost(values[a:b]) for a, b in zip((0, *c), (*c, n))) for c in divisions
               if all(b - a >= min_run for a, b in zip((0, *c), (*c, n))))


def test_levels_are_the_cheapest_division():
    rng = random.Random(4)
    for _ in range(60):
        values = [rng.choice([0, 0, 2, 5]) + rng.random() for _ in range(rng.randint(6, 13))]
        starts = outlook.level_starts(np.array(values), 3, 1.0)
        ends = [*starts[1:], len(values)]
        assert starts[0] == 0 and all(b - a >= 3 for a, b in zip(starts, ends))
        got = sum(1 + sum(abs(v - statistics.median(values[a:b])) for v in values[a:b]) for a, b in zip(starts, ends))
        assert math.isclose(got, best_cost(values, 3, 1.0))


def test_a_closure_and_a_short_series(spark):
    rows = [("A", 1, month(k), 100.0 + k % 2 if k < 20 else 10.0) for k in range(40) if k != 7] + [("A", 1, month(41), 0.0)]
    rows += [("B", 2, month(k), 10.0 ** k) for k in range(11)]
    got = {(r.iso3_country, r.first_month): tuple(r)[3:] for r in outlook.source_level_shifts(spark.createDataFrame(rows, MONTHS)).collect()}
    assert got == {("A", month(0)): (month(19), 19, 100.0, None), ("A", month(20)): (month(39), 20, 10.0, 100.0),
                   ("B", month(0)): (month(10), 11, 1e5, None)}
    assert outlook.source_level_shifts(spark.createDataFrame([], MONTHS)).count() == 0


def test_forecasts_follow_seasons_where_they_repeat_and_ignore_what_comes_after(spark):
    season = [1 + 0.5 * math.sin(k / 12 * 2 * math.pi) for k in range(12)]
    rows = [("A", s, month(k), 100.0 * s * season[k % 12]) for s in (1, 2, 3) for k in range(96)]
    rows += [("B", 9, month(3), 7.0)]
    later = [("A", 1, month(k), 1e9) for k in range(96, 108)] + [("C", 5, month(100), 1.0)]
    for given in (rows, rows + later):
        got = outlook.source_forecast(spark.createDataFrame(given, MONTHS)).collect()
        assert len(got) == 48 and {r.iso3_country for r in got} == {"A", "B"}
        for r in got:
            expected = 7.0 if r.iso3_country == "B" else 100.0 * r.source_id * season[r.month.month - 1]
            assert math.isclose(r.forecast, expected, rel_tol=0.02)
            assert r.measured == (1e9 if given is not rows and r.source_id == 1 else None)


def test_forecasts_beat_the_last_month(spark, data_root):
    folder = f"{data_root}/sf0.1"
    rows = jobs.source_forecast(spark, folder).where("measured > 0").toPandas()
    months = jobs.complete_monthly_series(spark, folder).where("not estimated and month < '2023-01-01'").toPandas()
    last = months.sort_values("month").groupby(["iso3_country", "source_id"]).co2.last().rename("last").reset_index()
    rows = rows.merge(last, on=["iso3_country", "source_id"])
    error = lambda guess: ((rows[guess] - rows["measured"]).abs() / rows["measured"]).median()
    assert len(rows) > 500 and error("forecast") < 0.8 * error("last")


PANEL = "country_code string, type string, month date, co2 double"


def test_seasons_are_taken_out(spark):
    season = [0.4, 1.6] * 6
    rows = [("A", "Road", month(k), (50.0 + k) * season[k % 12]) for k in range(48)]
    rows += [("B", "Road", month(k), 5.0) for k in range(30)] + [("C", "Road", month(k), 5.0) for k in range(13)]
    rows += [("D", "Road", month(k), 0.0) for k in range(30)] + [("E", "Road", month(k), 9.0) for k in range(30) if k != 15]
    got = {(r.country_code, r.month): r for r in seasonally_adjusted(spark.createDataFrame(rows, PANEL)).collect()}
    assert len(got) == len(rows)
    a = {m: r for (c, m), r in got.items() if c == "A"}
    values = [a[month(k)].co2 for k in range(48)]
    for k in range(48):
        if 6 <= k < 42:
            assert math.isclose(a[month(k)].trend, (sum(values[k - 5:k + 6]) + (values[k - 6] + values[k + 6]) / 2) / 12)
        else:
            assert a[month(k)].trend is None
        assert abs(a[month(k)].adjusted / (50 + k) - 1) < 0.05
    assert math.isclose(sum(a[month(k)].factor for k in range(12)), 12)
    assert all(math.isclose(got["B", month(k)].adjusted, 5.0) for k in range(30))
    assert all(got[c, month(k)].adjusted is None for c in "CDE" for k in range(13))


def test_inequality_splits_into_between_and_within(spark):
    rows = [("A", "Road", month(0), 6.0), ("A", "Rail", month(5), 2.0), ("B", "Road", month(1), 1.0), ("C", "Road", month(1), 0.0),
            ("D", "Road", month(2), 3.0), ("X", "Road", month(2), 9.0), ("A", "Road", month(12), 0.0),
            ("A", "Road", month(24), 4.0), ("B", "Road", month(24), 2.0)]
    people = {("A", 2015): 10, ("B", 2015): 20, ("C", 2015): 5, ("D", 2015): 5, ("X", 2015): 0, ("A", 2016): 3,
              ("A", 2017): 200, ("B", 2017): 100}
    population = spark.createDataFrame([(*k, v) for k, v in people.items()], "country_code string, year int, population bigint")
    groups = {"A": "rich", "B": "poor", "C": "poor", "D": "rich", "X": "rich"}
    dimension = spark.createDataFrame(list(groups.items()), "country_code string, income_group string")
    got = {r.year: r for r in indicators.emission_inequality(spark.createDataFrame(rows, PANEL), population, dimension).collect()}
    co2 = {"A": 8.0, "B": 1.0, "C": 0.0, "D": 3.0}
    theil = sum(v / 12 * math.log(v / 12 / (people[c, 2015] / 40)) for c, v in co2.items() if v)
    between = 11 / 12 * math.log(11 / 12 / (15 / 40)) + 1 / 12 * math.log(1 / 12 / (25 / 40))
    assert got[2015].n_countries == 4 and math.isclose(got[2015].theil, theil)
    assert math.isclose(got[2015].between_groups, between) and math.isclose(got[2015].within_groups, theil - between)
    assert tuple(got[2016]) == (2016, 1, None, None, None)
    assert abs(got[2017].theil) < 1e-12 and abs(got[2017].between_groups) < 1e-12


def inside(rings, x, y) -> bool:
    """Whether a point is inside an outline and outside its holes, by counting sides to the east."""
    crossed = 0
    for ring in rings:
        for (x0, y0), (x1, y1) in zip(ring, ring[1:] + ring[:1]):
            crossed += (y0 > y) != (y1 > y) and x < x0 + (y - y0) / (y1 - y0) * (x1 - x0)
    return crossed % 2 == 1


@pytest.mark.parametrize("rings", [
    [[[0.5, 0.5], [7.3, 1.2], [5.1, 6.6]]], [[[0.5, 0.5], [5.1, 6.6], [7.3, 1.2], [0.5, 0.5]]],
    [[[-3.0, 60.0], [4.0, 60.0], [4.0, 66.0], [-3.0, 66.0], [-3.0, 60.0]], [[-1.5, 61.5], [-1.5, 63.2], [2.5, 62.0]]],
    [[[177.2, -8.0], [185.4, -8.0], [181.0, -2.5]]]])
def test_cell_areas_agree_with_sampling(rings):
    cells = outline_cells(json.dumps({"type": "Polygon", "coordinates": rings}))
    steps, sampled = 40, {}
    for column in range(-5, 366):
        for row in {row for _, row in cells}:
            if (column % 360, row) in cells:
                hits = [math.cos(math.radians(row + (j + 0.5) / steps - 90)) for i in range(steps) for j in range(steps)
                        if inside(rings, column + (i + 0.5) / steps - 180, row + (j + 0.5) / steps - 90)]
                key = column % 360, row
                sampled[key] = sampled.get(key, 0.0) + sum(hits) * math.radians(1 / steps) ** 2
    assert sum(a > 1e-12 for a in cells.values()) > 10
    for key, area in cells.items():
        assert abs(area - sampled[key]) < 0.02 * math.radians(1) ** 2, key


def test_grid_adds_up_to_the_countries_spread(spark, data_root):
    folder = f"{data_root}/sf0.001"
    density = jobs.emission_density(spark, folder).where("area_km2 > 0").agg({"co2": "sum"}).first()[0]
    cells = jobs.gridded_emissions(spark, folder).collect()
    assert math.isclose(sum(r.co2 for r in cells), density, rel_tol=1e-9) and len({(r.lon, r.lat) for r in cells}) == len(cells)
    area = sum(outline_cells('{"type": "Polygon", "coordinates": [[[0, 0], [90, 0], [90, 90], [0, 90], [0, 0]]]}').values())
    assert math.isclose(area * EARTH_RADIUS_KM ** 2, 4 * math.pi * EARTH_RADIUS_KM ** 2 / 8)
    shapes = spark.createDataFrame([("A", "Member State", None), ("B", "Member State", "{}")], "iso3 string, status string, geometry string")
    assert gridded_emissions(jobs.load_fact(spark, folder), shapes).count() == 0


def squares(profiles, group):
    return sum(((profiles[group == g] - profiles[group == g].mean(axis=0)) ** 2).sum() for g in set(group))


def test_no_single_move_makes_better_groups():
    rng = np.random.default_rng(6)
    for n, k in ((40, 5), (12, 3), (5, 5), (3, 5), (1, 5)):
        profiles = rng.dirichlet(np.ones(5), n)
        profiles = np.vstack([profiles, profiles[:n // 3]])
        group = group_profiles(profiles, k)
        assert set(group) == set(range(min(k, n))) and (group[:n // 3] == group[n:]).all()
        before = squares(profiles, group)
        for i, g in itertools.product(range(len(profiles)), range(min(k, n))):
            moved = group.copy()
            moved[i] = g
            if len(set(moved)) == min(k, n):
                assert squares(profiles, moved) > before - 1e-9


def test_peer_shares(spark):
    rows = [("A", "Road", month(84), 3.0), ("A", "Aviation", month(90), 1.0), ("B", "Road", month(84), 30.0), ("B", "Aviation", month(84), 10.0),
            ("C", "Shipping", month(84), 5.0), ("D", "Road", month(84), 0.0), ("E", "Road", month(83), 5.0)]
    got = {r.country_code: r for r in country_peer_groups(spark.createDataFrame(rows, PANEL)).collect()}
    assert set(got) == {"A", "B", "C"} and (got["A"].aviation, got["A"].road, got["C"].shipping) == (0.25, 0.75, 1.0)
    assert got["A"].peer_group == got["B"].peer_group != got["C"].peer_group and got["A"].distance == 0
    assert country_peer_groups(spark.createDataFrame([], PANEL)).count() == 0
