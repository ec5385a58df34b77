"""Plan checks: no Python in the hot path, broadcast dimension, pushed filters."""

import re

import pytest

from emiscope import jobs
from helpers import same_rows

BATCH_JOBS = [
    "total_for_year", "total_by_type", "yearly_total", "yearly_by_type", "yearly_by_income_type",
    "yearly_by_region_type", "yearly_non_road", "top_emitters", "gdp_vs_sector_emissions",
    "gdp_vs_country_emissions", "map_table", "change_by_type", "change_by_type_income",
    "recent_change_by_region", "change_by_type_long", "change_vs_gdp", "aviation_split",
    "change_total", "country_type_year_totals", "change_by_country_type", "change_by_region_type",
    "change_by_country_window", "country_year_wide", "top_emitters_by_year",
    "top_emitters_by_code", "top_emitters_by_type", "largest_increases", "map_bins_by_year",
    "recent_change_by_country", "missing_year_report", "fact_drop_audit",
    "unmatched_country_codes", "sector_label_map", "totals_by_arrival_day",
    "approx_distribution_by_income", "approx_median_by_country_type", "monthly_profile",
    "gdp_growth_vs_emission_change", "revision_impact", "sector_share_by_region",
    "emission_intensity",
]


def plan_text(df) -> str:
    """The formatted physical plan, as ``df.explain("formatted")`` prints it."""
    jvm = df.sparkSession.sparkContext._jvm
    return jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.001"


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_no_python_udf_in_the_plan(spark, folder, name):
    text = plan_text(getattr(jobs, name)(spark, folder))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in text, name


def test_fact_join_is_broadcast_and_filters_reach_the_scan(spark, folder):
    df = jobs.top_emitters(spark, folder)
    text = plan_text(df)
    assert "BroadcastHashJoin" in text and "SortMergeJoin" not in text
    assert "StringEndsWith(source_file,_country_emissions.csv)" in text
    assert "EqualTo(gas,co2)" in text
    assert "GreaterThanOrEqual(start_time,2022-01-01" in text
    assert "LessThan(start_time,2023-01-01" in text


def test_scan_reads_only_the_columns_used(spark, folder):
    df = jobs.total_by_type(spark, folder)
    scans = [line for line in plan_text(df).splitlines() if "emission_records" in line]
    assert scans
    for unused in ("modified_date", "created_date", "end_time", "emissions_quantity_units",
                   "temporal_granularity", "source_id"):
        assert all(unused not in s for s in scans), unused


def test_top_n_trims_before_the_exchange(spark, folder):
    text = plan_text(jobs.top_emitters(spark, folder))
    assert text.count("WindowGroupLimit") >= 2


def test_sums_are_partial_before_the_shuffle(spark, folder):
    text = plan_text(jobs.yearly_by_type(spark, folder))
    assert "partial_sum" in text


@pytest.mark.parametrize("name", ["distribution_by_income", "box_outliers_by_region", "map_table"])
def test_small_aggregates_are_broadcast_not_shuffled_against(spark, folder, name):
    text = plan_text(getattr(jobs, name)(spark, folder))
    assert "SortMergeJoin" not in text, name


def test_revision_impact_shuffles_lines_once(spark, folder):
    text = plan_text(jobs.revision_impact(spark, folder))
    assert "LeftSemi" in text and "SortMergeJoin" not in text
    assert "partial_max" in text and "partial_sum" in text



def test_building_the_wide_tables_starts_no_job(spark, folder):
    from emiscope.operators.reshape import pivot_wide
    from emiscope.plans import analyses as A
    fact = jobs.load_fact(spark, folder)
    totals = A.country_year_totals(fact)
    tracker = spark.sparkContext.statusTracker()
    before = set(tracker.getJobIdsForGroup(None))
    wide = pivot_wide(totals, ["country_code"], "year", "co2", list(range(2015, 2024)))
    changes = A.change_by_type(fact)
    assert wide.columns[0] == "country_code" and changes.columns[:2] == ["type", "period"]
    assert set(tracker.getJobIdsForGroup(None)) == before


def test_a_one_year_figure_reads_one_year_of_a_stored_fact(spark, folder, scratch):
    jobs.build_emission_fact(spark, folder, f"{scratch}/fact")
    figure = jobs.figure_from_fact(spark, "top_emitters", f"{scratch}/fact")
    assert re.search(r"PartitionFilters: \[.*year#\d+ = 2022", plan_text(figure))
    ok, why = same_rows(figure.collect(), jobs.top_emitters(spark, folder).collect())
    assert ok, why
