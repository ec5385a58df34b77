"""A fixture small enough to check by hand: ties, gaps, other gases, dropped codes.

Country codes, names and numbers are made up for the test.
"""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from emiscope.plans import analyses as A
from emiscope.plans import maps as M
from emiscope.plans import quality as Q
from emiscope.plans.dimension import country_dimension, country_key_check
from emiscope.plans.fact import emission_fact
from emiscope.sources.schemas import EMISSION_SCHEMA

UTC = dt.timezone.utc
FILE = "release/x/{}_country_emissions.csv"

LINES = [
    ("AAA", 2021, "road-transportation", "co2", 100.0),
    ("AAA", 2022, "road-transportation", "co2", 150.0),
    ("AAA", 2022, "domestic-aviation", "co2", 20.0),
    ("AAA", 2022, "international-aviation", "co2", 30.0),
    ("AAA", 2022, "road-transportation", "ch4", 999.0),
    ("AAA", 2023, "road-transportation", "co2", 40.0),
    ("BBB", 2020, "railways", "co2", 80.0),
    ("BBB", 2022, "railways", "co2", 200.0),
    ("CCC", 2021, "other-transport", "co2", 5.0),
    ("CCC", 2022, "other-transport", "co2", None),
    ("DDD", 2022, "domestic-shipping", "co2", 7.0),
    ("ZZZ", 2022, "road-transportation", "co2", 11.0),
]


@pytest.fixture(scope="module")
def inputs(spark):
    rows = []
    for i, (code, year, sector, gas, q) in enumerate(LINES):
        start = dt.datetime(year, 1, 1, tzinfo=UTC)
        end = dt.datetime(year, 12, 31, 23, 59, 59, tzinfo=UTC)
        rows.append((code, start, end, sector, gas, q, "tonnes", "year", 1000 + i, start, start,
                     FILE.format(sector)))
    records = spark.createDataFrame(rows, EMISSION_SCHEMA)
    income = spark.createDataFrame(
        [("AAA", "North", "High income", None, "Alpha"), ("BBB", "South", "Low income", None, "Beta"),
         ("CCC", "South", "Low income", None, "Gamma"), ("DDD", None, "High income", None, "Delta")],
        "country_code string, region string, income_group string, special_notes string, "
        "table_name string")
    gdp = spark.createDataFrame(
        [("AAA", "Alpha, Rep.", 1000.0), ("BBB", "Beta", None), ("CCC", "Gamma", 50.0),
         ("DDD", "Delta", 70.0)], "country_code string, country_name string, x2022 double")
    shapes = spark.createDataFrame(
        [("AAA", "Alpha", "Member State", "{}"), ("BBB", "Beta", "Territory", "{}"),
         ("CCC", "Gamma", "Member State", "{}"), ("EEE", "Epsilon", "Member State", "{}")],
        "iso3 string, name string, status string, geometry string")
    return records, income, gdp, shapes


@pytest.fixture(scope="module")
def tables(inputs):
    records, income, gdp, shapes = inputs
    return emission_fact(records, country_dimension(income, gdp)), shapes


def rows_of(df, *order):
    return [tuple(r) for r in df.orderBy(*order).collect()]


def test_fact_has_nine_rows(tables):
    fact, _ = tables
    assert fact.count() == 9


def test_totals(tables):
    fact, _ = tables
    assert A.total_for_year(fact).first().co2 == 400.0
    assert rows_of(A.total_by_type(fact), "type_order") == [
        ("Other", 5.0, 1), ("Aviation", 50.0, 2), ("Railways", 280.0, 3), ("Road", 290.0, 4)]
    got = rows_of(A.yearly_total(fact), "year")
    assert [(y, round(v * 1e9, 6)) for y, v in got] == [(2020, 80.0), (2021, 105.0), (2022, 400.0)]
    assert rows_of(A.yearly_non_road(fact), "type", "year") == [
        ("Aviation", 2022, 50.0), ("Other", 2021, 5.0), ("Other", 2022, 0.0),
        ("Railways", 2020, 80.0), ("Railways", 2022, 200.0)]
    assert rows_of(A.aviation_split(fact), "type2") == [
        ("Domestic-aviation", 2022, 20.0), ("International-aviation", 2022, 30.0)]


def test_top_emitters_share_a_rank(tables):
    fact, _ = tables
    got = [(r.country_name, r.co2, r.rank) for r in A.top_emitters(fact).orderBy("rank", "country_name").collect()]
    assert got == [("Alpha, Rep.", 200.0, 1), ("Beta", 200.0, 1), ("Gamma", 0.0, 3)]


def test_gdp_scatters(tables):
    fact, _ = tables
    sector = A.gdp_vs_sector_emissions(fact).collect()
    assert len(sector) == 4
    assert sorted(r.country_code for r in sector) == ["AAA", "AAA", "AAA", "BBB"]
    assert [r.log_gdp for r in sector if r.country_code == "BBB"] == [None]
    country = {r.country_code: r for r in A.gdp_vs_country_emissions(fact).collect()}
    assert set(country) == {"AAA", "BBB", "CCC"}
    assert country["AAA"].log_co2 == pytest.approx(5.298317, abs=1e-6)
    assert country["BBB"].log_co2 == pytest.approx(5.298317, abs=1e-6)
    assert country["CCC"].co2 == 0.0 and country["CCC"].log_co2 is None


def test_map_table(tables):
    fact, shapes = tables
    got = {r.iso3: r for r in M.map_table(fact, shapes).collect()}
    assert set(got) == {"AAA", "CCC", "EEE"}
    assert got["AAA"].log_co2 == pytest.approx(5.298317, abs=1e-6) and got["AAA"].bin == 2
    assert got["AAA"].label == "<strong>Alpha</strong><br/>5.3 log CO<sup>2</sup> emissions (tonnes)"
    assert got["CCC"].log_co2 is None and got["EEE"].bin is None
    assert got["EEE"].label.startswith("<strong>Epsilon</strong><br/>NA ")


def known(df):
    return {(r[0], r[1]): r.dif for r in df.collect() if r.dif is not None}


def test_changes(tables):
    fact, _ = tables
    by_type = A.change_by_type(fact)
    assert by_type.count() == 32
    assert known(by_type) == {("Road", "dif22"): 50.0, ("Road", "dif23"): -110.0,
                              ("Other", "dif22"): -5.0}
    region = {(r.region, r.period): r.dif for r in A.recent_change_by_region(fact).collect()}
    assert region == {("North", "dif21"): None, ("North", "dif22"): 100.0,
                      ("South", "dif21"): -75.0, ("South", "dif22"): 195.0}
    long = A.change_by_type_long(fact)
    assert long.count() == 8
    assert {(r.type, r.year): r.dif for r in long.collect() if r.dif is not None} == {
        ("Road", 2022): 50.0, ("Road", 2023): -110.0, ("Other", 2022): -5.0}
    gdp = A.change_vs_gdp(fact).collect()
    assert len(gdp) == 24
    difs = {(r.country_code, r.period): (r.dif, r.log_dif) for r in gdp if r.dif is not None}
    assert set(difs) == {("AAA", "dif22"), ("AAA", "dif23"), ("CCC", "dif22")}
    assert difs[("AAA", "dif22")][1] == pytest.approx(math.log(100), abs=1e-6)
    assert difs[("AAA", "dif23")] == (-160.0, None) and difs[("CCC", "dif22")] == (-5.0, None)
    total = {r.period: r.dif for r in A.change_total(fact).collect()}
    assert len(total) == 7
    assert {p: d for p, d in total.items() if d is not None} == {"dif21": 25.0, "dif22": 295.0}


def test_group_totals_add_up_to_the_global_total(tables):
    fact, _ = tables
    by_type = sum(r.co2 for r in A.total_by_type(fact).collect())
    by_country = sum(r.co2 for r in A.country_year_totals(fact).collect())
    assert by_type == by_country == 625.0


def test_intensity_and_shares(tables):
    fact, _ = tables
    got = [(r.country_code, r.intensity, r.rank) for r in A.emission_intensity(fact).orderBy("rank").collect()]
    assert got == [("AAA", 200000.0, 1), ("CCC", 0.0, 2)]
    shares = {(r.region, r.year, r.type): r.share for r in A.sector_share_by_region(fact).collect()}
    assert shares[("North", 2022, "Road")] == 0.75 and shares[("North", 2022, "Aviation")] == 0.25
    assert shares[("South", 2022, "Railways")] == 1.0 and shares[("South", 2022, "Other")] == 0.0
    assert shares[("South", 2021, "Other")] == 1.0


def test_monthly_profile_by_hand(spark):
    # Monthly lines of two made-up countries; a yearly line, a NaN, a null, a
    # repeated line and a month seen in two years.
    monthly = [
        ("AAA", 2021, 1, "road-transportation", "month", 10.0),
        ("AAA", 2022, 1, "road-transportation", "month", 30.0),
        ("AAA", 2022, 1, "road-transportation", "month", 30.0),
        ("AAA", 2022, 7, "road-transportation", "month", 30.0),
        ("AAA", 2022, 7, "domestic-aviation", "month", float("nan")),
        ("AAA", 2022, 8, "road-transportation", "month", None),
        ("AAA", 2022, 1, "road-transportation", "year", 500.0),
        ("CCC", 2022, 3, "other-transport", "month", 0.0),
    ]
    rows = []
    for i, (code, year, month, sector, grain, q) in enumerate(monthly):
        start = dt.datetime(year, month, 1, tzinfo=UTC)
        rows.append((code, start, start, sector, "co2", q, "tonnes", grain, 2000 + i, start, start,
                     FILE.format(sector)))
    records = spark.createDataFrame(rows, EMISSION_SCHEMA)
    income = spark.createDataFrame(
        [("AAA", "North", "High income", None, "Alpha"), ("CCC", "South", "Low income", None, "Gamma")],
        "country_code string, region string, income_group string, special_notes string, "
        "table_name string")
    gdp = spark.createDataFrame([("AAA", "Alpha", 1.0), ("CCC", "Gamma", 1.0)],
                                "country_code string, country_name string, x2022 double")
    fact = emission_fact(records, country_dimension(income, gdp),
                         carry=("start_time", "temporal_granularity"))
    got = {(r.country_code, r.type, r.month): (r.n_years, r.co2, r.share)
           for r in A.monthly_profile(fact).collect()}
    assert got == {
        ("AAA", "Road", 1): (2, 70.0, 0.7),
        ("AAA", "Road", 7): (1, 30.0, 0.3),
        ("AAA", "Road", 8): (1, 0.0, 0.0),
        ("AAA", "Aviation", 7): (1, 0.0, None),
        ("CCC", "Other", 3): (1, 0.0, None),
    }


def test_gdp_growth_beside_emission_change(spark, tables):
    fact, _ = tables
    gdp = spark.createDataFrame(
        [("AAA", 2021, 900.0), ("AAA", 2022, 1000.0), ("AAA", 2023, 1100.0),
         ("CCC", 2021, 50.0), ("CCC", 2022, 60.0), ("CCC", 2023, None)],
        "country_code string, year int, gdp double")
    got = {(r.country_code, r.year): r for r in A.gdp_growth_vs_emission_change(fact, gdp).collect()}
    assert set(got) == {("AAA", 2021), ("AAA", 2022), ("AAA", 2023), ("BBB", 2020),
                        ("BBB", 2022), ("CCC", 2021), ("CCC", 2022)}
    a21, a22, a23 = got[("AAA", 2021)], got[("AAA", 2022)], got[("AAA", 2023)]
    assert a21.gdp_growth is None and a21.co2_change is None and a21.decoupled is None
    assert a22.gdp_growth == pytest.approx(1000 / 900 - 1) and a22.co2 == 200.0
    assert (a22.co2_change, a22.co2_growth, a22.decoupled) == (100.0, 1.0, False)
    assert a23.gdp_growth == pytest.approx(0.1)
    assert (a23.co2_change, a23.co2_growth, a23.decoupled) == (-160.0, -0.8, True)
    # BBB has no 2021 line and no GDP: every change in 2022 is null
    b22 = got[("BBB", 2022)]
    assert (b22.gdp, b22.co2_change, b22.co2_growth, b22.decoupled) == (None, None, None, None)
    c22 = got[("CCC", 2022)]
    assert c22.gdp_growth == pytest.approx(0.2)
    assert (c22.co2, c22.co2_change, c22.co2_growth, c22.decoupled) == (0.0, -5.0, -1.0, True)


def test_revision_impact_by_hand(spark):
    from emiscope.plans.revisions import revision_impact
    t0 = dt.datetime(2024, 1, 1, tzinfo=UTC)
    t1 = dt.datetime(2024, 6, 1, tzinfo=UTC)
    y22 = dt.datetime(2022, 3, 1, tzinfo=UTC)
    # (code, source, gas, quantity, modified): made-up lines of one period
    lines = [
        ("AAA", 1, "co2", 10.0, t0),   # first version of line 1
        ("AAA", 1, "co2", 10.0, t0),   # exact repeat
        ("AAA", 1, "co2", 12.0, t1),   # re-published: the newest version
        ("AAA", 2, "co2", 5.0, t0),    # a line seen once
        ("AAA", 3, "co2", 3.0, t1),    # tie at the newest version: 4.0 wins
        ("AAA", 3, "co2", 4.0, t1),
        ("AAA", 4, "co2", float("nan"), t0),
        ("AAA", 5, "ch4", 99.0, t0),   # another gas
        ("ZZZ", 6, "co2", 50.0, t0),   # unknown country
    ]
    rows = [(code, y22, y22, "road-transportation", gas, q, "tonnes", "month", src, t, t,
             FILE.format("road-transportation")) for code, src, gas, q, t in lines]
    records = spark.createDataFrame(rows, EMISSION_SCHEMA)
    income = spark.createDataFrame([("AAA", "North", "High income", None, "Alpha")],
                                   "country_code string, region string, income_group string, "
                                   "special_notes string, table_name string")
    gdp = spark.createDataFrame([("AAA", "Alpha", 1.0)],
                                "country_code string, country_name string, x2022 double")
    got = revision_impact(records, country_dimension(income, gdp)).collect()
    assert len(got) == 1
    r = got[0]
    assert (r.country_code, r.year) == ("AAA", 2022)
    assert (r.co2_all_lines, r.n_lines) == (44.0, 7)
    assert (r.co2_current, r.n_current) == (21.0, 4)
    assert r.excess == 23.0 and r.excess_share == pytest.approx(23.0 / 44.0)


def picked(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=str)


def test_rankings_by_year_code_and_type(tables):
    fact, _ = tables
    assert picked(A.top_emitters_by_year(fact, 1), "year", "country_name", "co2", "rank") == [
        (2020, "Beta", 80.0, 1), (2021, "Alpha, Rep.", 100.0, 1), (2022, "Alpha, Rep.", 200.0, 1), (2022, "Beta", 200.0, 1),
        (2023, "Alpha, Rep.", 40.0, 1)]
    assert picked(A.top_emitters_by_code(fact, n=3), "country_code", "co2", "rank") == [
        ("AAA", 200.0, 1), ("BBB", 200.0, 1), ("CCC", 0.0, 3)]
    assert picked(A.top_emitters_by_type(fact), "type", "country_code", "co2", "rank") == [
        ("Aviation", "AAA", 50.0, 1), ("Other", "CCC", 0.0, 1), ("Railways", "BBB", 200.0, 1), ("Road", "AAA", 150.0, 1)]


def test_changes_and_gaps_by_country(tables):
    fact, _ = tables
    assert picked(A.largest_increases(fact, n=1), "country_code", "dif", "rank") == [("AAA", 100.0, 1)]
    assert picked(A.recent_change_by_country(fact), "country_code", "region", "period", "dif") == [
        ("AAA", "North", "dif21", None), ("AAA", "North", "dif22", 100.0), ("BBB", "South", "dif21", None),
        ("BBB", "South", "dif22", None), ("CCC", "South", "dif21", None), ("CCC", "South", "dif22", -5.0)]
    assert picked(A.missing_year_report(fact, (2021, 2022)), "country_code", "type", "year", "prev_present") == [
        ("AAA", "Aviation", 2021, False), ("BBB", "Railways", 2021, True)]


def test_map_bins_of_several_years(tables):
    fact, shapes = tables
    got = picked(M.map_bins_by_year(fact, shapes, (2021, 2022)), "iso3", "year", "bin")
    assert got == [("AAA", 2021, 1), ("AAA", 2022, 2), ("CCC", 2021, 1), ("CCC", 2022, None), ("EEE", 2021, None), ("EEE", 2022, None)]


def test_totals_by_day_of_arrival(spark, inputs):
    records, income, gdp, _ = inputs
    fact = emission_fact(records, country_dimension(income, gdp), carry=("created_date",))
    day = lambda y: dt.date(y, 1, 1)   # the lines arrive when their year begins
    assert picked(A.totals_by_arrival_day(fact), "year", "arrival_date", "co2", "n_rows") == [
        (2020, day(2020), 80.0, 1), (2021, day(2021), 105.0, 2), (2022, day(2022), 400.0, 5), (2023, day(2023), 40.0, 1)]


def test_lost_lines_and_unknown_codes_are_counted(inputs):
    records, income, gdp, _ = inputs
    dimension = country_dimension(income, gdp)
    stray = records.where("iso3_country = 'BBB'").withColumn("source_file", F.lit("x_country_emissions.csv.bak"))
    assert picked(Q.fact_drop_audit(records.union(stray), dimension), "step", "n_rows", "quantity") == [
        ("file_pattern", 2, 280.0), ("kept", 9, 625.0), ("no_country", 2, 18.0), ("other_gas", 1, 999.0)]
    assert picked(Q.unmatched_country_codes(records, dimension), "iso3_country", "n_rows", "co2") == [("DDD", 1, 7.0), ("ZZZ", 1, 11.0)]
    assert country_key_check(income, gdp).count() == 0
    assert picked(country_key_check(income.union(income.where("country_code = 'AAA'")), gdp), "source", "code", "n") == [
        ("country_income", "AAA", 2), ("dimension", "AAA", 2)]
