"""Per-person, per-area and GDP indicators on small made-up countries."""

import json
import math

import pytest
from pyspark.sql import functions as F

from emiscope.functions.geometry import EARTH_RADIUS_KM, geojson_area_km2
from emiscope.plans import indicators as I

NAN = float("nan")


def fact(spark, rows):
    return spark.createDataFrame(rows, "country_code string, year int, type string, co2 double, gdp double")


def by_key(df, *keys):
    return {tuple(r[k] for k in keys): r for r in df.collect()}


def test_per_person_values_share_ranks_and_leave_gaps(spark):
    f = fact(spark, [("A", 2020, "Road", 10.0, None), ("A", 2020, "Rail", 10.0, None), ("B", 2020, "Road", 40.0, None),
                     ("C", 2020, "Road", 3.0, None), ("D", 2020, "Road", 9.0, None), ("E", 2020, "Road", None, None),
                     ("A", 2021, "Road", NAN, None)])
    people = spark.createDataFrame([("A", 2020, 10), ("B", 2020, 20), ("C", 2020, 3), ("D", 2020, 0), ("E", 2020, 7)],
                                   "country_code string, year int, population bigint")
    got = by_key(I.emissions_per_capita(f, people), "country_code", "year")
    assert {k: (r.co2, r.population, r.co2_per_person, r["rank"]) for k, r in got.items()} == {
        ("A", 2020): (20.0, 10, 2.0, 1), ("B", 2020): (40.0, 20, 2.0, 1), ("C", 2020): (3.0, 3, 1.0, 3),
        ("D", 2020): (9.0, 0, None, None), ("E", 2020): (0.0, 7, 0.0, 4), ("A", 2021): (0.0, None, None, None)}


def test_drivers_add_up_to_the_change(spark):
    grown = 1000.0 * (1 + 1e-9)
    f = fact(spark, [("A", 2020, "Road", 100.0, None), ("A", 2021, "Road", 150.0, None), ("A", 2023, "Road", 9.0, None),
                     ("B", 2020, "Road", 1000.0, None), ("B", 2021, "Road", grown, None),
                     ("C", 2020, "Road", 5.0, None), ("C", 2021, "Road", 5.0, None),
                     ("D", 2020, "Road", 1e-6, None), ("D", 2021, "Road", 1e9, None),
                     ("E", 2020, "Road", 0.0, None), ("E", 2021, "Road", 1.0, None)])
    years = [(c, y, 100.0 * (y - 2018) * (1 + ord(c) % 3)) for c in "ABCDE" for y in (2020, 2021)]
    gdp = spark.createDataFrame(years, "country_code string, year int, gdp double")
    people = spark.createDataFrame([(c, y, 1000 + 7 * (y - 2020)) for c in "ABCDE" for y in (2020, 2021)],
                                   "country_code string, year int, population bigint")
    got = by_key(I.emission_change_drivers(f, gdp, people), "country_code", "year")
    assert set(got) == {(c, 2021) for c in "ABCDE"}
    for (code, _), r in got.items():
        parts = (r.population_effect, r.income_effect, r.intensity_effect)
        if code == "E":
            assert parts == (None, None, None)
        else:
            assert math.isclose(sum(parts), r.co2 - r.previous_co2, rel_tol=1e-9, abs_tol=1e-9), code
    a = got["A", 2021]
    weight = 50.0 / math.log(1.5)
    assert math.isclose(a.population_effect, weight * math.log(1.007))
    assert math.isclose(a.intensity_effect, weight * (math.log(1.5) - math.log(1.5)), abs_tol=1e-9)


def test_a_known_power_law_is_found_and_currency_moves_only_the_intercept(spark):
    rows = [(f"C{i}", 2022, "Road", 3.0 * g ** 0.8, g) for i, g in enumerate([1e9, 5e9, 1e12, 4e12])]
    rows += [("C0", 2022, "Rail", 7.0, 1e9), ("C1", 2022, "Rail", 7.0, 5e9),   # equal totals
             ("C0", 2022, "Air", 7.0, 1e9), ("C1", 2022, "Air", 0.0, 5e9),     # one country left
             ("C0", 2022, "Sea", None, None), ("C0", 2021, "Old", 1.0, 1.0)]
    got = by_key(I.gdp_elasticity_by_type(fact(spark, rows)), "type")
    assert set(got) == {("Road",), ("Rail",), ("Air",), ("Sea",)}
    road = got["Road",]
    assert (road.n, round(road.slope, 9), round(road.intercept, 7), round(road.r2, 9)) == (4, 0.8, round(math.log(3), 7), 1.0)
    assert tuple(got["Rail",])[1:] == (2, 0.0, pytest.approx(math.log(7)), None)
    assert tuple(got["Air",])[1:] == (1, None, None, None)
    assert tuple(got["Sea",])[1:] == (0, None, None, None)
    other = by_key(I.gdp_elasticity_by_type(fact(spark, rows).withColumn("gdp", F.col("gdp") * 130)), "type")["Road",]
    assert math.isclose(other.slope, road.slope) and not math.isclose(other.intercept, road.intercept)


def box(west, south, east, north):
    return [[west, south], [east, south], [east, north], [west, north], [west, south]]


def box_km2(west, south, east, north):
    bands = math.sin(math.radians(north)) - math.sin(math.radians(south))
    return EARTH_RADIUS_KM ** 2 * math.radians(east - west) * bands


OUTER, HOLE, ISLAND = (10, -20, 50, 40), (20, 0, 30, 10), (170, 60, 190, 80)
# sides straight in longitude and latitude: the triangle's area is an integral of band widths
TRIANGLE = [[0, 0], [30, 0], [0, 60], [0, 0]]


def triangle_km2(steps=20_000):
    bands = (((i + 0.5) * 60 / steps) for i in range(steps))
    return sum(EARTH_RADIUS_KM ** 2 * math.radians(30 * (1 - lat / 60)) * math.cos(math.radians(lat))
               * math.radians(60 / steps) for lat in bands)


@pytest.mark.parametrize("geometry,expected", [
    ({"type": "Polygon", "coordinates": [box(*OUTER)]}, box_km2(*OUTER)),
    ({"type": "Polygon", "coordinates": [box(*OUTER)[::-1]]}, box_km2(*OUTER)),
    ({"type": "Polygon", "coordinates": [box(*OUTER)[:-1]]}, box_km2(*OUTER)),
    ({"type": "Polygon", "coordinates": [box(*OUTER), box(*HOLE)]}, box_km2(*OUTER) - box_km2(*HOLE)),
    ({"type": "MultiPolygon", "coordinates": [[box(*OUTER), box(*HOLE)[::-1]], [box(*ISLAND)]]},
     box_km2(*OUTER) - box_km2(*HOLE) + box_km2(*ISLAND)),
    ({"type": "Polygon", "coordinates": [TRIANGLE]}, triangle_km2()),
    ({"type": "Polygon", "coordinates": [[[1, 2, 9.5], [1, 2, 9.5]]]}, 0.0),
    ({"type": "Polygon", "coordinates": []}, 0.0), ({"type": "Point", "coordinates": [1, 2]}, 0.0), (None, 0.0)])
def test_outline_areas(spark, geometry, expected):
    text = None if geometry is None else json.dumps(geometry)
    got = spark.createDataFrame([(text,)], "g string").select(geojson_area_km2("g").alias("km2")).first().km2
    assert math.isclose(got, expected, rel_tol=1e-7, abs_tol=1e-9)


def test_density_adds_features_of_one_code(spark):
    shape = json.dumps({"type": "Polygon", "coordinates": [box(*HOLE)]})
    shapes = spark.createDataFrame([("A", "Member State", shape), ("A", "Member State", shape), ("B", "Territory", shape),
                                    ("C", "Member State", shape), (None, "Member State", shape),
                                    ("D", "Member State", "{}")], "iso3 string, status string, geometry string")
    f = fact(spark, [(c, 2022, "Road", 5e6, None) for c in "ABD"] + [("C", 2021, "Road", 1.0, None)])
    got = by_key(I.emission_density(f, shapes), "iso3")
    assert set(got) == {("A",), ("C",), ("D",)}
    assert math.isclose(got["A",].co2_per_km2, 5e6 / (2 * box_km2(*HOLE)), rel_tol=1e-9)
    assert got["C",].co2 is None and got["C",].co2_per_km2 is None
    assert got["D",].area_km2 == 0.0 and got["D",].co2_per_km2 is None
