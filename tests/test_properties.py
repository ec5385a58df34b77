"""Properties the figure tables must keep whatever the data: totals add up,
yearly changes telescope, the two ways of computing a change agree, and the
partitioning of the input changes no result."""

import pytest

from emiscope import jobs
from emiscope.plans import analyses as A
from helpers import same_rows


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def fact(request, spark, data_root):
    return jobs.load_fact(spark, f"{data_root}/{request.param}")


def test_type_totals_add_up_to_the_global_total(fact):
    by_type = sum(r.co2 for r in A.total_by_type(fact).collect())
    by_country_year = sum(r.co2 for r in A.country_year_totals(fact).collect())
    overall = sum(r.co2_gt for r in A.yearly_by_type(fact).collect()) * 1e9
    assert by_type == pytest.approx(by_country_year, rel=1e-9)
    assert by_type == pytest.approx(overall, rel=1e-9)


def test_changes_of_a_gapless_series_add_up_to_last_minus_first(fact):
    long = A.change_by_type_long(fact).collect()
    series: dict[str, dict[int, float]] = {}
    for r in long:
        series.setdefault(r.type, {})[r.year] = r.co2
    difs: dict[str, dict[str, float]] = {}
    for r in A.change_by_type(fact).collect():
        difs.setdefault(r.type, {})[r.period] = r.dif
    checked = 0
    for type_, totals in series.items():
        years = sorted(totals)
        periods = [f"dif{y % 100:02d}" for y in years[1:]]
        if years != list(range(years[0], years[-1] + 1)):
            continue
        if not all(difs.get(type_, {}).get(p) is not None for p in periods):
            continue
        total_change = sum(difs[type_][p] for p in periods)
        assert total_change == pytest.approx(totals[years[-1]] - totals[years[0]],
                                              rel=1e-9, abs=1e-6), type_
        checked += 1
    assert checked > 0


def test_pivoted_and_windowed_changes_agree(fact):
    pivoted = {(r.type, r.period): r.dif for r in A.change_by_type(fact).collect()}
    both = 0
    for r in A.change_by_type_long(fact).collect():
        key = (r.type, f"dif{r.year % 100:02d}")
        if key in pivoted and r.dif is not None:
            assert pivoted[key] == pytest.approx(r.dif, rel=1e-9, abs=1e-6), key
            both += 1
        elif key in pivoted:
            assert pivoted[key] is None, key
    assert both > 0


@pytest.mark.parametrize("plan", [A.country_year_totals, A.yearly_by_income_type,
                                  A.change_by_type, A.top_emitters, A.monthly_profile,
                                  A.distribution_by_region])
def test_repartitioning_the_input_changes_no_result(spark, data_root, plan):
    carry = ("start_time", "temporal_granularity") if plan is A.monthly_profile else ()
    fact = jobs.load_fact(spark, f"{data_root}/odd", carry=carry)
    one = plan(fact.repartition(1)).collect()
    many = plan(fact.repartition(13, "type2")).collect()
    ok, why = same_rows(one, many)
    assert ok, why
