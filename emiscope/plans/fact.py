"""The enriched CO2 fact table, the input of every analysis.

Raw lines -> keep delivery files and CO2 -> calendar year, cleaned sector ->
inner join to the country dimension. The dimension is broadcast (after a
size check), so the facts are never shuffled for the join and a country that
holds a large share of the lines causes no skew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emiscope.functions.categories import transport_type
from emiscope.functions.instants import utc_year, utc_year_start
from emiscope.functions.text import sentence_case, strip_sector_suffixes
from emiscope.operators.joins import broadcast_if_small
from emiscope.sources.schemas import DELIVERY_SUFFIX

FACT_COLUMNS = ("country_code", "year", "type2", "co2", "country_name", "gdp",
                "region", "income_group", "type")

MEASURED_GAS = "co2"


def sector_labels(sector: str = "original_inventory_sector"):
    """(type2, type) columns for a raw sector spelling.

    type2 deletes every '-transportation' then every '-transport' and puts the
    label in sentence case; type folds domestic and international aviation and
    shipping. Matching is exact, so 'ROAD-TRANSPORTATION' stays its own label.
    """
    type2 = sentence_case(strip_sector_suffixes(F.col(sector)))
    return type2, transport_type(type2)


def delivered_lines(records: DataFrame, suffix: str = DELIVERY_SUFFIX) -> DataFrame:
    """Lines whose delivering file name matches the delivery pattern."""
    return records.where(F.col("source_file").endswith(suffix))


def year_window(years) -> F.Column:
    """A start_time range covering the given UTC years, for scan pruning."""
    ys = sorted(set(years))
    return ((F.col("start_time") >= utc_year_start(ys[0]))
            & (F.col("start_time") < utc_year_start(ys[-1] + 1)))


def emission_fact(records: DataFrame, dimension: DataFrame, years=None,
                  carry: tuple[str, ...] = (), gas: str = MEASURED_GAS) -> DataFrame:
    """Build the fact table F: one row per kept line, repeats and revisions kept.

    ``years`` restricts the facts to those UTC years; the start_time range is
    pushed into the Parquet scan, so a one-year figure reads only the row
    groups of that year. ``carry`` keeps extra raw columns (for example
    created_date) after the fact columns.
    """
    lines = delivered_lines(records).where(F.col("gas") == F.lit(gas))
    if years is not None:
        lines = lines.where(year_window(years))
    lines = lines.select(
        F.col("iso3_country").alias("country_code"),
        utc_year("start_time").alias("year"),
        F.col("original_inventory_sector").alias("__sector"),
        F.col("emissions_quantity").alias("co2"),
        *carry)
    if years is not None:
        lines = lines.where(F.col("year").isin(*sorted(set(years))))
    joined = lines.join(broadcast_if_small(dimension), "country_code", "inner")
    type2, type_ = sector_labels("__sector")
    return joined.select("country_code", "year", type2.alias("type2"), "co2", "country_name",
                         "gdp", "region", "income_group", type_.alias("type"), *carry)


def sector_label_map(records: DataFrame) -> DataFrame:
    """Every raw sector spelling with its cleaned label, type and line count."""
    counts = records.groupBy("original_inventory_sector").agg(F.count(F.lit(1)).alias("n_rows"))
    type2, type_ = sector_labels()
    return counts.select("original_inventory_sector", type2.alias("type2"),
                         type_.alias("type"), "n_rows")
