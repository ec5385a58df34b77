"""Jobs whose result is not fixed exactly: sketches, the whole refresh, headers."""

import math

import pytest

from emiscope import jobs
from emiscope.functions.text import clean_header_name
from helpers import duck, same_rows


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


def positive_logs(con, key):
    sql = ("SELECT {k}, ln(co2) FROM fact WHERE year = 2022 AND co2 > 0 AND NOT isnan(co2)")
    from emiscope.plans.reference_sql import reference_sql
    body = reference_sql("build_emission_fact").split("\nSELECT country_code, year")[0]
    rows = con.sql(body + "\n" + sql.format(k=key)).fetchall()
    groups = {}
    for g, v in rows:
        groups.setdefault(g, []).append(v)
    return groups


def within_rank_error(values, q, p):
    s = sorted(values)
    n = len(s)
    # the two engines' logs may differ in the last bit
    ranks = [i + 1 for i, v in enumerate(s) if math.isclose(v, q, rel_tol=1e-12)]
    return bool(ranks) and min(abs(r - p * n) for r in ranks) <= 0.01 * n + 1


@pytest.mark.parametrize("job,key", [("approx_distribution_by_income", "income_group"),
                                     ("approx_distribution_by_region", "region")])
def test_sketch_quartiles_stay_within_the_rank_error(spark, folder, job, key):
    groups = positive_logs(duck(folder), key)
    got = {r[key]: r for r in getattr(jobs, job)(spark, folder).collect()}
    assert set(got) == set(groups)
    for g, vals in groups.items():
        assert got[g].n == len(vals)
        for col, p in (("q1", 0.25), ("median", 0.5), ("q3", 0.75)):
            assert within_rank_error(vals, got[g][col], p), (g, col)


def test_sketch_median_per_country_and_type(spark, folder):
    from emiscope.plans.reference_sql import reference_sql
    body = reference_sql("build_emission_fact").split("\nSELECT country_code, year")[0]
    rows = duck(folder).sql(body + "\nSELECT country_code, type, co2 FROM fact").fetchall()
    groups = {}
    for c, t, v in rows:
        groups.setdefault((c, t), [])
        if v is not None and not math.isnan(v):
            groups[(c, t)].append(v)
    got = {(r.country_code, r.type): r for r in jobs.approx_median_by_country_type(spark, folder).collect()}
    assert set(got) == set(groups)
    for k, vals in groups.items():
        assert got[k].n == len(vals)
        if vals:
            assert within_rank_error(vals, got[k].median, 0.5), k
        else:
            assert got[k].median is None


def test_refresh_writes_every_figure_as_the_jobs_compute_it(spark, data_root, scratch):
    folder = f"{data_root}/sf0.001"
    summary = {r.figure: r for r in jobs.refresh_all_figures(spark, folder, f"{scratch}/out").collect()}
    assert "emission_fact" in summary and "map_table" in summary
    assert summary["emission_fact"].n_rows == jobs.load_fact(spark, folder).count()
    for name in ("top_emitters", "change_by_type", "distribution_by_region", "box_outliers_by_income", "map_table",
                 "emission_intensity", "sector_share_by_region"):
        stored = spark.read.parquet(summary[name].path)
        fresh = getattr(jobs, name)(spark, folder)
        ok, why = same_rows(stored.select(*fresh.columns).collect(), fresh.collect())
        assert ok, (name, why)
        assert summary[name].n_rows == stored.count()


def test_header_report_lists_every_column(spark, folder):
    rows = jobs.clean_header_names(spark, folder).collect()
    tables = {"country_income", "gdp_by_year", "admin_boundaries"}
    assert {r.table_name for r in rows} == tables
    for t in tables:
        cols = spark.read.parquet(f"{folder}/{t}.parquet").columns
        mine = sorted((r.position, r.raw_name, r.clean_name) for r in rows if r.table_name == t)
        assert [m[1] for m in mine] == cols
        assert [m[0] for m in mine] == list(range(1, len(cols) + 1))
        assert all(m[2] == clean_header_name(m[1]) for m in mine)
