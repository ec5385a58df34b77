"""Figure tables computed from the fact table F.

Every function takes F (see :mod:`emiscope.plans.fact`) and returns a lazy
DataFrame. Totals skip null and NaN and are 0 for all-missing groups; logs are
natural logs of positive values, null otherwise. The script's constants are
default arguments.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emiscope.functions.categories import INCOME_LEVELS, level_position
from emiscope.functions.instants import utc_date
from emiscope.functions.numeric import in_billions, ln_positive, positive
from emiscope.functions.sums import partial_sum, safe_sum
from emiscope.functions.text import wrap_words
from emiscope.operators.aggregate import global_sum, positions, top_n_with_ties
from emiscope.operators.quantiles import (approx_quantiles, box_outliers, box_stats,
                                          box_stats_of_counts, group_median, median_of_counts,
                                          ranged_counts)
from emiscope.operators.reshape import period_change, period_totals_wide, previous_period_diff

FIGURE_YEAR = 2022
EXCLUDED_YEAR = 2023
CHANGE_YEARS = tuple(range(2016, 2024))
RECENT_YEARS = (2021, 2022)
SERIES_YEARS = tuple(range(2015, 2024))
TOP_N = 10
LABEL_WIDTH = 10


def _year(fact: DataFrame, year: int) -> DataFrame:
    return fact.where(F.col("year") == F.lit(year))


def income_order(col: str = "income_group"):
    return level_position(col, INCOME_LEVELS).alias("income_order")


# Totals ---------------------------------------------------------------------

def total_for_year(fact: DataFrame, year: int = FIGURE_YEAR) -> DataFrame:
    """One row: total CO2 of the year (0 when the year has no rows)."""
    return global_sum(_year(fact, year), "co2")


def total_by_type(fact: DataFrame) -> DataFrame:
    """Total per type over all years, with its position from smallest total."""
    totals = fact.groupBy("type").agg(safe_sum("co2").alias("co2"))
    return positions(totals, [F.col("co2").asc(), F.col("type").asc()], "type_order")


def yearly_total(fact: DataFrame, excluded_year: int = EXCLUDED_YEAR) -> DataFrame:
    """Total per year in billions of tonnes, without the excluded year."""
    kept = fact.where(F.col("year") != F.lit(excluded_year))
    return kept.groupBy("year").agg(in_billions(safe_sum("co2")).alias("co2_gt"))


def yearly_by_type(fact: DataFrame) -> DataFrame:
    """Total per type and year in billions of tonnes, all years."""
    return fact.groupBy("type", "year").agg(in_billions(safe_sum("co2")).alias("co2_gt"))


def yearly_by_income_type(fact: DataFrame) -> DataFrame:
    """Total and its log per income group, type and year, with the fixed order."""
    totals = fact.groupBy("income_group", "type", "year").agg(safe_sum("co2").alias("co2"))
    return totals.select("income_group", income_order(), "type", "year", "co2",
                         ln_positive("co2").alias("log_co2"))


def yearly_by_region_type(fact: DataFrame) -> DataFrame:
    """Total and its log per region, type and year."""
    totals = fact.groupBy("region", "type", "year").agg(safe_sum("co2").alias("co2"))
    return totals.select("region", "type", "year", "co2", ln_positive("co2").alias("log_co2"))


def yearly_non_road(fact: DataFrame, dropped_type: str = "Road") -> DataFrame:
    """Tonnes per type and year for every type except the dropped one."""
    kept = fact.where(F.col("type") != F.lit(dropped_type))
    return kept.groupBy("type", "year").agg(safe_sum("co2").alias("co2"))


def aviation_split(fact: DataFrame, family: str = "Aviation") -> DataFrame:
    """Tonnes per cleaned sector label and year within one transport type."""
    kept = fact.where(F.col("type") == F.lit(family))
    return kept.groupBy("type2", "year").agg(safe_sum("co2").alias("co2"))


def country_year_totals(fact: DataFrame) -> DataFrame:
    """Total, row count and log total per country and year."""
    totals = fact.groupBy("country_code", "year").agg(
        safe_sum("co2").alias("co2"), F.count(F.lit(1)).alias("n_rows"))
    return totals.withColumn("log_co2", ln_positive("co2"))


def country_type_year_totals(fact: DataFrame) -> DataFrame:
    """Total per country, type and year: the finest roll-up of the facts."""
    return fact.groupBy("country_code", "type", "year").agg(safe_sum("co2").alias("co2"))


def country_year_wide(fact: DataFrame, years=SERIES_YEARS) -> DataFrame:
    """One row per country with a yYYYY column of its total for each year.

    A year without rows is null, a year whose values are all missing is 0.
    """
    return period_totals_wide(fact, ["country_code"], "year", "co2", list(years),
                              [f"y{y}" for y in years])


def totals_by_arrival_day(fact_with_arrival: DataFrame, arrival: str = "created_date") -> DataFrame:
    """Tonnes per fact year and UTC publication day of the delivering line."""
    from emiscope.functions.instants import utc_date
    return (fact_with_arrival.groupBy("year", utc_date(arrival).alias("arrival_date"))
            .agg(safe_sum("co2").alias("co2"), F.count(F.lit(1)).alias("n_rows")))


# Rankings -------------------------------------------------------------------

def top_emitters(fact: DataFrame, year: int = FIGURE_YEAR, n: int = TOP_N) -> DataFrame:
    """The n largest emitters of the year by country name, ties at the cut kept."""
    totals = _year(fact, year).groupBy("country_name").agg(safe_sum("co2").alias("co2"))
    top = top_n_with_ties(totals, "co2", n)
    return top.select("country_name", "co2", in_billions("co2").alias("co2_gt"), "rank")


def top_emitters_by_year(fact: DataFrame, n: int = TOP_N) -> DataFrame:
    """The n largest emitters of every year by country name, ties kept."""
    totals = fact.groupBy("year", "country_name").agg(safe_sum("co2").alias("co2"))
    top = top_n_with_ties(totals, "co2", n, partition_by=["year"])
    return top.select("year", "country_name", "co2", in_billions("co2").alias("co2_gt"), "rank")


def top_emitters_by_code(fact: DataFrame, year: int = FIGURE_YEAR, n: int = TOP_N) -> DataFrame:
    """The n largest emitters of the year by country code, ties kept."""
    totals = (_year(fact, year).groupBy("country_code", "country_name")
              .agg(safe_sum("co2").alias("co2")))
    top = top_n_with_ties(totals, "co2", n)
    return top.select("country_code", "country_name", "co2",
                      in_billions("co2").alias("co2_gt"), "rank")


def top_emitters_by_type(fact: DataFrame, year: int = FIGURE_YEAR, n: int = TOP_N) -> DataFrame:
    """For every type, the n countries with the largest total of the year."""
    totals = (_year(fact, year).groupBy("type", "country_code", "country_name")
              .agg(safe_sum("co2").alias("co2")))
    top = top_n_with_ties(totals, "co2", n, partition_by=["type"])
    return top.select("type", "country_code", "country_name", "co2", "rank")


def largest_increases(fact: DataFrame, year: int = FIGURE_YEAR, n: int = TOP_N) -> DataFrame:
    """The n countries whose total rose most from year - 1 to year, ties kept."""
    change = period_change(fact, ["country_code", "country_name"], periods=[year])
    known = change.where(F.col("dif").isNotNull())
    top = top_n_with_ties(known, "dif", n)
    return top.select("country_code", "country_name", "period", "dif", "rank")


# Distributions --------------------------------------------------------------

def _positive_logs(fact: DataFrame, year: int) -> DataFrame:
    return _year(fact, year).where(positive("co2")).withColumn("log_co2", F.log("co2"))


def distribution_by_income(fact: DataFrame, year: int = FIGURE_YEAR,
                           accuracy: int | None = None) -> DataFrame:
    """Box statistics of log CO2 of the year's positive rows per income group."""
    stats = box_stats(_positive_logs(fact, year), ["income_group"], "log_co2",
                      accuracy=accuracy)
    return stats.select("income_group", income_order(), "n", "whisker_low", "q1", "median",
                        "q3", "whisker_high", "n_outliers")


def distribution_by_region(fact: DataFrame, year: int = FIGURE_YEAR,
                           width: int = LABEL_WIDTH, accuracy: int | None = None) -> DataFrame:
    """Box statistics per region, ordered by the median of raw emissions.

    The order uses every present value of the year, zeros and negatives
    included; the statistics use logs of positive values only.
    """
    rows = _year(fact, year)
    if accuracy is None:
        # one pass over the rows: logs keep the order of the counted values
        counts = ranged_counts(rows, ["region"], "co2")
        medians = median_of_counts(counts, ["region"], "__raw_median")
        stats = box_stats_of_counts(counts.where(positive("v")).withColumn("v", F.log("v")), ["region"])
    else:
        medians = group_median(rows, ["region"], "co2", "__raw_median", accuracy)
        stats = box_stats(_positive_logs(fact, year), ["region"], "log_co2", accuracy=accuracy)
    joined = stats.join(medians, "region", "left")
    ordered = positions(joined, [F.col("__raw_median").asc_nulls_last(), F.col("region").asc()],
                        "region_order")
    return ordered.select("region", wrap_words("region", width).alias("region_label"),
                          "region_order", "n", "whisker_low", "q1", "median", "q3",
                          "whisker_high", "n_outliers")


def box_outliers_by(fact: DataFrame, key: str, year: int = FIGURE_YEAR) -> DataFrame:
    """The year's positive rows with log CO2 and whether each is outside its box."""
    rows = _positive_logs(fact, year).select("country_code", "type2", key, "log_co2")
    flagged = box_outliers(rows, [key], "log_co2")
    return flagged.select("country_code", "type2", key, "log_co2", "is_outlier")


def approx_distribution(fact: DataFrame, key: str, year: int = FIGURE_YEAR,
                        accuracy: int = 10000) -> DataFrame:
    """Sketch-based quartiles of log CO2 of the year's positive rows per group."""
    q = approx_quantiles(_positive_logs(fact, year), [key], "log_co2", accuracy=accuracy)
    return q.select(key, "n", F.col("q_0").alias("q1"), F.col("q_1").alias("median"),
                    F.col("q_2").alias("q3"))


def approx_median_by_country_type(fact: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Sketch median of line CO2 per country and type; n 0 and null without values."""
    groups = fact.groupBy("country_code", "type").agg(
        F.count(F.when(~F.isnan("co2"), F.col("co2"))).alias("n"),
        F.percentile_approx(F.when(~F.isnan("co2"), F.col("co2")), 0.5, accuracy).alias("median"))
    return groups


# GDP against emissions ------------------------------------------------------

def gdp_vs_sector_emissions(fact: DataFrame, year: int = FIGURE_YEAR) -> DataFrame:
    """Every positive row of the year with log GDP and log CO2."""
    rows = _year(fact, year).where(positive("co2"))
    return rows.select("country_code", "type", "type2", "income_group", income_order(),
                       ln_positive("gdp").alias("log_gdp"), F.log("co2").alias("log_co2"))


def gdp_vs_country_emissions(fact: DataFrame, year: int = FIGURE_YEAR) -> DataFrame:
    """Each country's total of the year beside its GDP, region and income group.

    The attributes depend only on the code (one dimension row per code), so
    they ride along in the grouping instead of a second pass over the facts.
    """
    totals = (_year(fact, year).groupBy("country_code", "income_group", "region", "gdp")
              .agg(safe_sum("co2").alias("co2")))
    return totals.select("country_code", "income_group", "region", "gdp", "co2",
                         ln_positive("gdp").alias("log_gdp"), ln_positive("co2").alias("log_co2"))


# Changes --------------------------------------------------------------------

def change_by_type(fact: DataFrame, years=CHANGE_YEARS) -> DataFrame:
    """Yearly change per type, in tonnes and billions of tonnes."""
    ch = period_change(fact, ["type"], periods=years)
    return ch.withColumn("dif_gt", in_billions("dif"))


def change_by_type_income(fact: DataFrame, years=CHANGE_YEARS) -> DataFrame:
    """Yearly change per type and income group."""
    return period_change(fact, ["type", "income_group"], periods=years)


def change_by_country_type(fact: DataFrame, years=CHANGE_YEARS) -> DataFrame:
    """Yearly change per country and type, dense over the listed periods."""
    return period_change(fact, ["country_code", "type"], periods=years)


def change_by_region_type(fact: DataFrame, years=CHANGE_YEARS) -> DataFrame:
    """Yearly change per region and type, in tonnes and billions of tonnes."""
    ch = period_change(fact, ["region", "type"], periods=years)
    return ch.withColumn("dif_gt", in_billions("dif"))


def recent_change_by_region(fact: DataFrame, years=RECENT_YEARS) -> DataFrame:
    """Change per region in the recent years against the year before."""
    ch = period_change(fact, ["region"], periods=years)
    return ch.withColumn("dif_gt", in_billions("dif"))


def recent_change_by_country(fact: DataFrame, years=RECENT_YEARS) -> DataFrame:
    """Change per country in the recent years, with region and income group."""
    ch = period_change(fact, ["country_code", "region", "income_group"], periods=years)
    return ch.select("country_code", "region", "income_group", "period", "dif",
                     in_billions("dif").alias("dif_gt"))


def change_vs_gdp(fact: DataFrame, years=CHANGE_YEARS) -> DataFrame:
    """Yearly change per country beside its GDP, with logs; decreases get no log."""
    ch = period_change(fact, ["country_code", "gdp"], periods=years)
    return ch.select("country_code", "period", "dif", "gdp",
                     ln_positive("dif").alias("log_dif"), ln_positive("gdp").alias("log_gdp"))


def change_total(fact: DataFrame, excluded_year: int = EXCLUDED_YEAR,
                 years=tuple(range(2016, 2023))) -> DataFrame:
    """Overall yearly change without the excluded year's rows."""
    kept = fact.where(F.col("year") != F.lit(excluded_year))
    ch = period_change(kept, [], periods=years)
    return ch.withColumn("dif_gt", in_billions("dif"))


def change_by_type_long(fact: DataFrame) -> DataFrame:
    """Yearly total per type beside its change from the previous calendar year."""
    totals = fact.groupBy("type", "year").agg(safe_sum("co2").alias("co2"))
    return previous_period_diff(totals, ["type"], "co2").select("type", "year", "co2", "dif")


def change_by_country_window(fact: DataFrame) -> DataFrame:
    """Total per country, type and year with its change from year - 1."""
    totals = country_type_year_totals(fact)
    return previous_period_diff(totals, ["country_code", "type"], "co2").select(
        "country_code", "type", "year", "co2", "dif")


def missing_year_report(fact: DataFrame, years=SERIES_YEARS) -> DataFrame:
    """Years without any fact row for each country and type.

    One aggregate collects the (few) present years of each group; the listed
    years are generated per group, so no join is needed.
    """
    lo, hi = min(years), max(years)
    present = fact.groupBy("country_code", "type").agg(F.collect_set("year").alias("__present"))
    listed = present.select("country_code", "type", "__present",
                            F.explode(F.sequence(F.lit(lo), F.lit(hi))).alias("year"))
    if set(years) != set(range(lo, hi + 1)):
        listed = listed.where(F.col("year").isin(*years))
    gaps = listed.where(~F.array_contains("__present", F.col("year")))
    return gaps.select("country_code", "type", F.col("year").cast("int").alias("year"),
                       F.array_contains("__present", F.col("year") - 1).alias("prev_present"))


# Intensity and shares -------------------------------------------------------

def emission_intensity(fact: DataFrame, year: int = FIGURE_YEAR) -> DataFrame:
    """Tonnes of CO2 per million dollars of GDP for each country with a positive GDP.

    co2 is the country's total of the year; rank orders countries by
    descending intensity, ties sharing a rank.
    """
    totals = (_year(fact, year).where(positive("gdp"))
              .groupBy("country_code", "country_name", "gdp").agg(safe_sum("co2").alias("co2")))
    with_intensity = totals.withColumn("intensity", F.col("co2") / (F.col("gdp") / F.lit(1e6)))
    ranked = top_n_with_ties(with_intensity, "intensity", n=None)
    return ranked.select("country_code", "country_name", "co2", "gdp", "intensity", "rank")


def sector_share_by_region(fact: DataFrame) -> DataFrame:
    """Each transport type's share of its region's total, per region and year.

    share is null when the region's total of the year is 0.
    """
    from pyspark.sql import Window
    totals = fact.groupBy("region", "year", "type").agg(safe_sum("co2").alias("co2"))
    region_total = F.sum("co2").over(Window.partitionBy("region", "year"))
    return totals.select("region", "year", "type", "co2",
                         (F.col("co2") / F.nullif(region_total, F.lit(0.0))).alias("share"))


def monthly_profile(lines: DataFrame) -> DataFrame:
    """Seasonal profile: CO2 per country, type and calendar month of monthly lines.

    ``lines`` is the fact table carrying start_time and temporal_granularity;
    yearly lines are left out because they cannot be placed in a month. Per
    (country_code, type, month): co2 is the total (null and NaN skipped),
    n_years the number of years with a line in that month, and share the
    month's part of the country and type's total over all months, null when
    that total is 0.

    Plan: one grouped aggregate per (country, type, month, year) - partial
    sums before the shuffle, so a country holding many lines sends only a
    few rows per task - then small re-groupings of those totals.
    """
    from pyspark.sql import Window
    monthly = lines.where(F.lower(F.trim("temporal_granularity")) == F.lit("month"))
    by_year = (monthly.groupBy("country_code", "type",
                               F.month(utc_date("start_time")).alias("month"), "year")
               .agg(partial_sum("co2").alias("co2")))
    totals = (by_year.groupBy("country_code", "type", "month")
              .agg(F.count(F.lit(1)).alias("n_years"),
                   F.coalesce(F.sum("co2"), F.lit(0.0)).alias("co2")))
    whole = F.sum("co2").over(Window.partitionBy("country_code", "type"))
    return totals.select("country_code", "type", "month", "n_years", "co2",
                         (F.col("co2") / F.nullif(whole, F.lit(0.0))).alias("share"))


def gdp_growth_vs_emission_change(fact: DataFrame, gdp_long: DataFrame) -> DataFrame:
    """Year-over-year GDP growth beside the change of CO2, per country and year.

    One row per (country_code, year) with facts. co2 is the year's total
    (null and NaN skipped); co2_change and co2_growth compare it with the
    previous calendar year's total, and gdp_growth compares GDP (from
    ``gdp_long``: country_code, year, gdp) with the previous year's. A
    missing previous year, or a previous value of 0, gives null. decoupled
    is true where GDP grew while CO2 fell.

    Plan: one grouped aggregate of the facts; the previous year comes from a
    one-year range frame over the per-country totals (a few rows per
    country), and GDP - one row per code and year - joins after a size check.
    """
    from pyspark.sql import Window

    from emiscope.operators.joins import broadcast_if_small
    by_country = Window.partitionBy("country_code").orderBy("year").rangeBetween(-1, -1)
    totals = fact.groupBy("country_code", "year").agg(safe_sum("co2").alias("co2"))
    totals = totals.withColumn("__co2_prev", F.max("co2").over(by_country))
    gdp = gdp_long.select("country_code", F.col("year").cast("int").alias("year"),
                          F.col("gdp").cast("double").alias("gdp"))
    gdp = gdp.withColumn("__gdp_prev", F.max("gdp").over(by_country))
    joined = totals.join(broadcast_if_small(gdp), ["country_code", "year"], "left")
    gdp_growth = F.col("gdp") / F.nullif(F.col("__gdp_prev"), F.lit(0.0)) - F.lit(1.0)
    co2_growth = F.col("co2") / F.nullif(F.col("__co2_prev"), F.lit(0.0)) - F.lit(1.0)
    return joined.select(
        "country_code", "year", "gdp", gdp_growth.alias("gdp_growth"), "co2",
        (F.col("co2") - F.col("__co2_prev")).alias("co2_change"), co2_growth.alias("co2_growth"),
        ((gdp_growth > F.lit(0.0)) & (co2_growth < F.lit(0.0))).alias("decoupled"))

