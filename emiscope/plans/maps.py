"""Map tables: member-state features with binned log totals and labels.

Country totals are aggregated first and stored (one row per country and year),
so Spark broadcasts them by their size and the long geometry text is not
shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emiscope.functions.numeric import LOG_BIN_EDGES, bin_by_edges, ln_positive, short_number
from emiscope.functions.sums import safe_sum
from emiscope.operators.joins import stored_aggregate

MEMBER_STATE = "Member State"
SERIES_YEARS = tuple(range(2015, 2024))

# Tooltip template: bold name, line break, the rounded log total.
LABEL_PREFIX = "<strong>"
LABEL_MIDDLE = "</strong><br/>"
LABEL_SUFFIX = " log CO<sup>2</sup> emissions (tonnes)"


def member_states(boundaries: DataFrame, status: str = MEMBER_STATE) -> DataFrame:
    """Features whose status is exactly ``status``."""
    return boundaries.where(F.col("status") == F.lit(status))


def tooltip_label(name: str = "name", value: str = "log_co2"):
    """'<strong>name</strong><br/>N log CO<sup>2</sup> emissions (tonnes)'."""
    return F.concat(F.lit(LABEL_PREFIX), F.coalesce(F.col(name), F.lit("NA")),
                    F.lit(LABEL_MIDDLE), short_number(value, 1), F.lit(LABEL_SUFFIX))


def map_table(fact: DataFrame, boundaries: DataFrame, year: int = 2022,
              edges=LOG_BIN_EDGES) -> DataFrame:
    """Every member-state feature with its log total of the year, bin and label.

    log_co2 is null where the code is null, has no rows that year or the total
    is not positive. A code on two features gives two rows.
    """
    totals = (fact.where(F.col("year") == F.lit(year)).groupBy("country_code")
              .agg(safe_sum("co2").alias("__total")))
    logs = (totals.select(F.col("country_code").alias("__code"),
                          ln_positive("__total").alias("log_co2"))
                  .where(F.col("log_co2").isNotNull()))
    feats = member_states(boundaries).select("iso3", "name", "geometry")
    joined = feats.join(stored_aggregate(logs), feats["iso3"] == F.col("__code"), "left")
    return joined.select("iso3", "name", "geometry", "log_co2",
                         bin_by_edges("log_co2", edges).alias("bin"),
                         tooltip_label("name", "log_co2").alias("label"))


def map_bins_by_year(fact: DataFrame, boundaries: DataFrame, years=SERIES_YEARS,
                     edges=LOG_BIN_EDGES) -> DataFrame:
    """The map bin of every member-state feature for every listed year."""
    ys = sorted(set(years))
    totals = (fact.where(F.col("year").isin(*ys)).groupBy("country_code", "year")
              .agg(safe_sum("co2").alias("__total")))
    logs = totals.select(F.col("country_code").alias("__code"), F.col("year").alias("__year"),
                         ln_positive("__total").alias("log_co2"))
    feats = member_states(boundaries).select(
        "iso3", "name", F.explode(F.array(*[F.lit(y) for y in ys])).alias("year"))
    cond = (feats["iso3"] == F.col("__code")) & (feats["year"] == F.col("__year"))
    joined = feats.join(stored_aggregate(logs), cond, "left")
    return joined.select("iso3", "name", F.col("year").cast("int").alias("year"), "log_co2",
                         bin_by_edges("log_co2", edges).alias("bin"))
