"""Country totals set against people, GDP and land: indicators that make countries comparable."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emiscope.functions.geometry import geojson_area_km2
from emiscope.functions.numeric import is_finite, positive
from emiscope.functions.sums import safe_sum
from emiscope.operators.joins import broadcast_if_small, stored_aggregate
from emiscope.plans.analyses import FIGURE_YEAR
from emiscope.plans.maps import MEMBER_STATE, member_states


def _country_years(fact: DataFrame) -> DataFrame:
    return fact.groupBy("country_code", "year").agg(safe_sum("co2").alias("co2"))


def emissions_per_capita(fact: DataFrame, population: DataFrame) -> DataFrame:
    """Tonnes of CO2 per inhabitant of each country and year, ranked within the year.

    ``population`` holds (country_code, year, population). A country without a
    positive population stays, with neither a value nor a rank. Equal values
    share a rank and leave a gap after them.
    """
    joined = _country_years(fact).join(broadcast_if_small(population), ["country_code", "year"], "left")
    rows = joined.withColumn("co2_per_person",
                             F.when(F.col("population") > 0, F.col("co2") / F.col("population")))
    # one row per country and year: a year's rows are few
    order = Window.partitionBy("year").orderBy(F.col("co2_per_person").desc_nulls_last())
    rank = F.when(F.col("co2_per_person").isNotNull(), F.rank().over(order)).cast("int")
    return rows.select("country_code", "year", "co2", "population", "co2_per_person", rank.alias("rank"))


def _log_ratio(now: Column, before: Column) -> Column:
    """ln(now / before), also accurate where both are almost equal."""
    ratio = now / before
    return F.when(ratio.between(0.5, 2.0), F.log1p((now - before) / before)).otherwise(F.log(ratio))


def emission_change_drivers(fact: DataFrame, gdp: DataFrame, population: DataFrame) -> DataFrame:
    """Each country's yearly CO2 change split among people, wealth and intensity.

    CO2 is population x GDP per person x CO2 per unit of GDP. Each factor's
    part is the logarithmic mean of both years' CO2 times the log of the factor's
    growth, so the three parts add up to the whole change. ``gdp`` and
    ``population`` hold (country_code, year, value). A country and year has a row
    if it has a total for that year and the one before; the parts are null unless
    all six values are positive and finite.
    """
    previous = Window.partitionBy("country_code").orderBy("year").rangeBetween(-1, -1)

    def with_previous(df: DataFrame, value: str) -> DataFrame:
        return df.withColumn(f"{value}_before", F.max(value).over(previous))

    totals = with_previous(_country_years(fact), "co2").where(F.col("co2_before").isNotNull())
    people = population.select("country_code", "year", F.col("population").cast("double").alias("population"))
    rows = (totals.join(broadcast_if_small(with_previous(gdp.select("country_code", "year", "gdp"), "gdp")),
                        ["country_code", "year"], "left")
                  .join(broadcast_if_small(with_previous(people, "population")), ["country_code", "year"], "left"))
    names = [n for v in ("co2", "gdp", "population") for n in (v, f"{v}_before")]
    known = F.lit(True)
    for n in names:
        known = known & positive(n) & is_finite(n)
    c, c0, g, g0, p, p0 = (F.col(n) for n in names)
    growth_c, growth_g, growth_p = _log_ratio(c, c0), _log_ratio(g, g0), _log_ratio(p, p0)
    mean = F.when(c == c0, c).otherwise((c - c0) / growth_c)
    return rows.select(
        "country_code", "year", "co2", F.col("co2_before").alias("previous_co2"),
        F.when(known, mean * growth_p).alias("population_effect"),
        F.when(known, mean * (growth_g - growth_p)).alias("income_effect"),
        F.when(known, mean * (growth_c - growth_g)).alias("intensity_effect"))


def gdp_elasticity_by_type(fact: DataFrame, year: int = FIGURE_YEAR) -> DataFrame:
    """The line ln(CO2) = intercept + slope ln(GDP) over countries, for each transport type.

    A country counts for a type when its total and its GDP are positive and
    finite; n counts them. slope, intercept and r2 are null unless two different GDP
    values count; r2 is null too when all totals are equal. Spark merges means
    and squared deviations, not raw sums of squares, so large logs keep their digits.
    """
    totals = (fact.where(F.col("year") == F.lit(year)).groupBy("type", "country_code", "gdp")
              .agg(safe_sum("co2").alias("co2")))
    counts = positive("co2") & is_finite("co2") & positive("gdp") & is_finite("gdp")
    x, y = F.when(counts, F.log("gdp")), F.when(counts, F.log("co2"))
    lines = totals.groupBy("type").agg(
        F.count(x).alias("n"), F.regr_slope(y, x).alias("slope"), F.regr_intercept(y, x).alias("intercept"),
        F.regr_r2(y, x).alias("r2"), (F.min(x) < F.max(x)).alias("sloped"), (F.min(y) < F.max(y)).alias("varied"))
    return lines.select("type", "n", F.when(F.col("sloped"), F.col("slope")).alias("slope"),
                        F.when(F.col("sloped"), F.col("intercept")).alias("intercept"),
                        F.when(F.col("sloped") & F.col("varied"), F.col("r2")).alias("r2"))


def emission_density(fact: DataFrame, boundaries: DataFrame, year: int = FIGURE_YEAR,
                     status: str = MEMBER_STATE) -> DataFrame:
    """Tonnes of the year's CO2 per square kilometre of each member state.

    The features of one code are added up. co2 is null for a code without
    emission lines; the density also where the area is 0.
    """
    shapes = member_states(boundaries, status).where(F.col("iso3").isNotNull())
    areas = shapes.groupBy("iso3").agg(F.sum(geojson_area_km2("geometry")).alias("area_km2"))
    totals = (fact.where(F.col("year") == F.lit(year)).groupBy(F.col("country_code").alias("iso3"))
              .agg(safe_sum("co2").alias("co2")))
    joined = areas.join(stored_aggregate(totals), "iso3", "left")
    return joined.select("iso3", "area_km2", "co2",
                         F.when(F.col("area_km2") > 0, F.col("co2") / F.col("area_km2")).alias("co2_per_km2"))


def emission_inequality(panel: DataFrame, population: DataFrame, dimension: DataFrame) -> DataFrame:
    """How unequally each year's CO2 is spread over people, as a Theil index.

    ``panel`` holds (country_code, month, co2). 0 means equal CO2 per person everywhere.
    between_groups is what remains if every income group shared its CO2 equally,
    within_groups the rest. Countries without a positive population are left
    out; all three are null in a year without CO2.
    """
    totals = panel.groupBy("country_code", F.year("month").alias("year")).agg(F.sum("co2").alias("co2"))
    people = population.where(F.col("population") > 0).select("country_code", "year", "population")
    countries = (totals.join(broadcast_if_small(people), ["country_code", "year"])
                 .join(broadcast_if_small(dimension.select("country_code", "income_group")), "country_code"))
    # one row per country and year from here on
    year, group = Window.partitionBy("year"), Window.partitionBy("year", "income_group")
    whole_co2, whole_people = F.sum("co2").over(year), F.sum("population").over(year)

    def part(co2: Column, people: Column) -> Column:
        """A share of CO2 times the log of its ratio to the share of people."""
        share = co2 / F.nullif(whole_co2, F.lit(0.0))
        return F.when(share == 0, F.lit(0.0)).otherwise(share * F.log(share / (people / whole_people)))

    among_groups = part(F.sum("co2").over(group), F.sum("population").over(group)) / F.count(F.lit(1)).over(group)
    parts = countries.select("year", part(F.col("co2"), F.col("population")).alias("own"), among_groups.alias("grouped"))
    index = parts.groupBy("year").agg(F.count(F.lit(1)).alias("n_countries"), F.sum("own").alias("theil"),
                                      F.sum("grouped").alias("between_groups"))
    return index.withColumn("within_groups", F.col("theil") - F.col("between_groups"))
