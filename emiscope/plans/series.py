"""Single sources' emission series: lines out of scale, and months without a value."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emiscope.functions.instants import utc_date, utc_year
from emiscope.functions.numeric import is_finite, positive
from emiscope.operators.joins import stored_aggregate
from emiscope.operators.quantiles import lower_median
from emiscope.plans.fact import MEASURED_GAS, delivered_lines, sector_labels
from emiscope.plans.quality import clean_rows, flag_lines
from emiscope.plans.revisions import LINE_IDENTITY, latest_revisions

SERIES = ("source_id", "gas", "temporal_granularity")
SCALE_FACTOR = 1000.0


def with_typical_quantity(lines: DataFrame, factor: float = SCALE_FACTOR, series=SERIES,
                          value: str = "emissions_quantity") -> DataFrame:
    """Every line, with ``typical`` and ``ratio`` on those far too large for their series.

    typical is the lower median of the series' positive, finite values, repeated
    lines counted; ratio is the line's value / typical. Both are null on lines that are
    missing, not finite or at most ``factor`` times typical.

    Only a series whose largest value exceeds ``factor`` times its smallest can hold
    such a line, so medians are computed for those alone. Their values are
    spread over tasks by range, and adaptive execution splits a source
    holding a large share of the lines in the final join.
    """
    keys = list(series)
    usable = lines.where(positive(value) & is_finite(value)).select(*keys, value)
    spread = usable.groupBy(*keys).agg(F.min(value).alias("__low"), F.max(value).alias("__high"))
    suspects = stored_aggregate(spread.where(F.col("__high") > F.col("__low") * F.lit(factor)).select(*keys))
    medians = stored_aggregate(lower_median(usable.join(suspects, keys, "left_semi"), keys, value, "typical"))
    joined = lines.join(medians, keys, "left")
    too_large = is_finite(value) & (F.col(value) > F.col("typical") * F.lit(factor))
    return joined.select(*lines.columns, F.when(too_large, F.col("typical")).alias("typical"),
                         F.when(too_large, F.col(value) / F.col("typical")).alias("ratio"))


def fill_months(months: DataFrame, series: list[str]) -> DataFrame:
    """(series, month, co2, estimated) without gaps between each series' first and last month.

    ``months`` has one row per series and month with a value. A missing month
    lies on the straight line between its nearest neighbours and is marked
    ``estimated``.
    """
    order = Window.partitionBy(*series).orderBy("month")
    known = months.select("*", F.lead("month").over(order).alias("__next_month"), F.lead("co2").over(order).alias("__next"))
    steps = F.coalesce(F.months_between("__next_month", "month").cast("int"), F.lit(1))
    filled = known.withColumn("__steps", steps).withColumn("__step", F.explode(F.sequence(F.lit(0), F.col("__steps") - 1)))
    share = F.col("__step") / F.col("__steps")
    between = F.col("co2") * (1 - share) + F.col("__next") * share
    return filled.select(*series, F.add_months("month", F.col("__step")).alias("month"),
                         F.when(F.col("__step") == 0, F.col("co2")).otherwise(between).alias("co2"),
                         (F.col("__step") > 0).alias("estimated"))


def _monthly_values(current: DataFrame, series: list[str]) -> DataFrame:
    """Each series' sum of finite quantities per UTC month, of current monthly lines."""
    monthly = current.where((F.col("temporal_granularity") == "month") & is_finite("emissions_quantity"))
    return monthly.groupBy(*series, F.trunc(utc_date("start_time"), "MM").alias("month")).agg(
        F.sum("emissions_quantity").alias("co2"))


# In table order up to the last column needed: ties between versions fall as in latest_revisions of whole lines.
_VERSIONED = [*LINE_IDENTITY, "end_time", "emissions_quantity", "emissions_quantity_units", "temporal_granularity", "modified_date"]


def complete_monthly_series(lines: DataFrame, gas: str = MEASURED_GAS) -> DataFrame:
    """A gapless monthly series for every country and source, missing months estimated.

    ``lines`` are delivered lines; the newest version of each monthly line of
    ``gas`` counts. A month's value is the sum of its finite quantities; see
    :func:`fill_months` for months without one.

    Lines are summed per month before a series is put in order, so a series
    has one row per month there, however many lines it has.
    """
    measured = lines.where((F.col("gas") == F.lit(gas)) & F.col("iso3_country").isNotNull()).select(*_VERSIONED)
    series = ["iso3_country", "source_id"]
    return fill_months(_monthly_values(latest_revisions(measured), series), series)


def clean_monthly_panel(records: DataFrame, dimension: DataFrame, gas: str = MEASURED_GAS,
                        factor: float = SCALE_FACTOR) -> DataFrame:
    """Monthly CO2 per country and transport type from raw lines that can be trusted.

    Lines that fail a check or are out of scale go first, so a faulty new
    version leaves the older one standing; then the newest version of each line
    counts. A series is a source's lines of one sector. Its monthly lines give
    its months, gaps filled; a yearly line spreads evenly over its year if the series
    has no month there. co2_estimated is the part from filled gaps, n_series
    the number of series with a value.
    """
    in_scale = with_typical_quantity(delivered_lines(records), factor).where(F.col("typical").isNull())
    trusted = clean_rows(flag_lines(in_scale, dimension)).where(F.col("gas") == F.lit(gas))
    current = latest_revisions(trusted.select(*_VERSIONED))
    series = ["iso3_country", "source_id", "original_inventory_sector"]
    monthly = fill_months(_monthly_values(current, series), series)
    year = F.year("month").alias("year")
    spread = (current.where((F.col("temporal_granularity") == "year") & F.col("emissions_quantity").isNotNull())
              .groupBy(*series, utc_year("start_time").alias("year")).agg((F.sum("emissions_quantity") / 12).alias("co2"))
              .join(monthly.select(*series, year).distinct(), [*series, "year"], "left_anti")
              .select(*series, F.explode(F.sequence(F.lit(1), F.lit(12))).alias("__m"), "year", "co2")
              .select(*series, F.make_date("year", "__m", F.lit(1)).alias("month"), "co2", F.lit(False).alias("estimated")))
    _, type_ = sector_labels()
    return (monthly.unionByName(spread)
            .groupBy(F.col("iso3_country").alias("country_code"), type_.alias("type"), "month")
            .agg(F.sum("co2").alias("co2"), F.sum(F.when(F.col("estimated"), F.col("co2")).otherwise(0.0)).alias("co2_estimated"),
                 F.count(F.lit(1)).alias("n_series")))


def seasonally_adjusted(panel: DataFrame) -> DataFrame:
    """The months of a panel without their yearly rhythm.

    ``panel`` holds (country_code, type, month, co2). trend is a centred mean
    over twelve months, both end months counting half. factor says how a calendar month usually lies
    to the trend, the twelve of a series averaging 1; adjusted is co2 / factor.
    Each is null where months are missing for it.
    """
    series = ["country_code", "type"]
    months = panel.select(*series, "month", "co2", F.month("month").alias("__of_year"),
                          (F.year("month") * 12 + F.month("month")).alias("__at"))
    near = Window.partitionBy(*series).orderBy("__at")
    wide, inner = near.rangeBetween(-6, 6), near.rangeBetween(-5, 5)
    trend = F.when(F.count("co2").over(wide) == 13, (F.sum("co2").over(wide) + F.sum("co2").over(inner)) / 24)
    rows = months.withColumn("trend", trend)
    raw = (rows.where(F.col("trend") > 0).groupBy(*series, "__of_year").agg(F.avg(F.col("co2") / F.col("trend")).alias("__raw")))
    whole = Window.partitionBy(*series)
    mean = F.when(F.count("__raw").over(whole) == 12, F.nullif(F.avg("__raw").over(whole), F.lit(0.0)))
    factors = raw.select(*series, "__of_year", (F.col("__raw") / mean).alias("factor"))
    joined = rows.join(factors, [*series, "__of_year"], "left")
    return joined.select(*series, "month", "co2", "trend", "factor",
                         (F.col("co2") / F.nullif(F.col("factor"), F.lit(0.0))).alias("adjusted"))
