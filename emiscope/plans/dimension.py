"""The country dimension: GDP joined to income-group metadata.

Precondition for every total: one row per country code in each input table.
A repeated code multiplies fact rows; :func:`country_key_check` reports them.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DIMENSION_COLUMNS = ("country_code", "country_name", "gdp", "region", "income_group")


def _filled(col: str):
    c = F.col(col)
    return c.isNotNull() & (c != F.lit(""))


def complete_metadata(country_income: DataFrame) -> DataFrame:
    """Code, region and income group of every metadata row with all three filled.

    Empty strings count as missing, as a CSV reader reads them. Aggregates
    fall out here because their region is null.
    """
    meta = country_income.select("country_code", "region", "income_group")
    return meta.where(_filled("country_code") & _filled("region") & _filled("income_group"))


def country_dimension(country_income: DataFrame, gdp_by_year: DataFrame,
                      gdp_column: str = "x2022") -> DataFrame:
    """One row per country: name, GDP of the chosen year, region, income group.

    Inner join on the exact (case-sensitive) code; a null GDP is kept.
    """
    gdp = gdp_by_year.select("country_code", "country_name", F.col(gdp_column).alias("gdp"))
    joined = gdp.join(complete_metadata(country_income), "country_code", "inner")
    return joined.select(*DIMENSION_COLUMNS)


def values_by_year(wide: DataFrame, value: str, value_type: str = "double") -> DataFrame:
    """A table with a column x1960, x1961, ... per year as one row per country code and year.

    Missing values stay, as null.
    """
    years = [c for c in wide.columns if re.fullmatch(r"x\d{4}", c)]
    long = wide.unpivot(["country_code", "country_name"], years, "__col", value)
    return long.select("country_code", "country_name", F.substring("__col", 2, 4).cast("int").alias("year"),
                       F.col(value).cast(value_type).alias(value))


def country_key_check(country_income: DataFrame, gdp_by_year: DataFrame,
                      dimension: DataFrame | None = None) -> DataFrame:
    """Codes occurring more than once in either metadata table or the dimension.

    Returns (source, code, n); null codes form one group. An empty result
    means joins to the dimension cannot inflate totals.
    """
    dim = dimension if dimension is not None else country_dimension(country_income, gdp_by_year)
    parts = []
    for source, df in (("country_income", country_income), ("gdp_by_year", gdp_by_year),
                       ("dimension", dim)):
        counts = (df.groupBy(F.col("country_code").alias("code"))
                    .agg(F.count(F.lit(1)).alias("n"))
                    .where(F.col("n") > 1))
        parts.append(counts.select(F.lit(source).alias("source"), "code", "n"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
