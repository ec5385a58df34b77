"""Current versions of re-published emission lines.

A line is re-published with the same identity and a later modified_date. The
current table keeps one row per identity: the newest version. Merging is an
aggregate with ``max_by`` (partial aggregation map-side), so applying new
lines later gives the same table as one run over all lines, in any order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emiscope.functions.instants import utc_date, utc_year
from emiscope.functions.sums import partial_sum, present, safe_sum
from emiscope.operators.joins import broadcast_if_small
from emiscope.plans.fact import MEASURED_GAS
from emiscope.sources import versions
from emiscope.sources.schemas import EMISSION_FIELDS

# Columns that identify one estimate line across re-publications.
LINE_IDENTITY = ("source_id", "iso3_country", "original_inventory_sector", "gas", "start_time")

# Partition column of the current-lines table: the UTC year of start_time.
# start_time is part of the identity, so every version of a line is in one year.
LINE_YEAR = "line_year"
# Folder value of lines without a start_time, as partitioned writes name it.
NO_YEAR = "__HIVE_DEFAULT_PARTITION__"


def latest_revisions(lines: DataFrame, identity=LINE_IDENTITY,
                     version: str = "modified_date") -> DataFrame:
    """One row per identity: a row with the greatest ``version``.

    Nulls in identity columns group together; exact repeats collapse. Rows
    compare by ``version`` first and then by every other column in table
    order (null lowest), so among different rows sharing the newest version
    the same one wins in every run and in every order of arrival.
    """
    fields = list(lines.columns)
    # identity columns come from the grouping: filters on them reach the scan
    ordered = [version, *[c for c in fields if c != version and c not in identity]]
    newest = lines.groupBy(*identity).agg(F.max(F.struct(*ordered)).alias("__row"))
    return newest.select(*[c if c in identity else F.col(f"__row.`{c}`").alias(c) for c in fields])


def revision_impact(lines: DataFrame, dimension: DataFrame, identity=LINE_IDENTITY,
                    version: str = "modified_date", gas: str = MEASURED_GAS) -> DataFrame:
    """How much repeated and re-published lines add to each country-year total.

    ``lines`` are delivered lines; ``dimension`` the known countries. Per
    (country_code, year) of the measured gas: co2_all_lines and n_lines over
    every line (what the figures count), co2_current and n_current over the
    newest version of each line (as :func:`latest_revisions` picks it),
    excess = co2_all_lines - co2_current and excess_share = excess /
    co2_all_lines (null when that total is 0). Totals skip null and NaN;
    excess is summed line by line, so it is exactly 0 where no line repeats.

    Plan: unknown countries are dropped by a semi-join with the broadcast
    dimension; one grouped aggregate by line identity then yields, per line,
    its newest version's value, the sum over all its versions and their
    count - all partial aggregates, so repeats combine before the shuffle -
    and a small second aggregate rolls those up per country and year.
    """
    fields = list(lines.columns)
    ordered = [version, *[c for c in fields if c != version]]
    codes = dimension.select(F.col("country_code").alias("iso3_country"))
    known = (lines.where(F.col("gas") == F.lit(gas))
             .join(broadcast_if_small(codes), "iso3_country", "left_semi"))
    per_line = known.groupBy(*identity).agg(
        F.max(F.struct(*ordered))["emissions_quantity"].alias("__current"),
        partial_sum("emissions_quantity").alias("__all"),
        F.count(F.lit(1)).alias("__n"))
    # Each line's own excess (its versions' sum minus its newest value) is
    # exactly 0 for a line seen once, so excess carries no rounding noise
    # from subtracting two large totals.
    line_excess = (F.coalesce(F.col("__all"), F.lit(0.0))
                   - F.coalesce(present("__current"), F.lit(0.0)))
    totals = per_line.groupBy(F.col("iso3_country").alias("country_code"),
                              utc_year("start_time").alias("year")).agg(
        F.coalesce(F.sum("__all"), F.lit(0.0)).alias("co2_all_lines"),
        F.sum("__n").alias("n_lines"),
        safe_sum("__current").alias("co2_current"),
        F.count(F.lit(1)).alias("n_current"),
        F.coalesce(F.sum(line_excess), F.lit(0.0)).alias("excess"))
    return totals.select(
        "country_code", "year", "co2_all_lines", "n_lines", "co2_current", "n_current", "excess",
        (F.col("excess") / F.nullif(F.col("co2_all_lines"), F.lit(0.0))).alias("excess_share"))


# Quantities up to this size are summed as decimals, to 12 places; larger ones count as infinite.
_EXACT_LIMIT = 1e24


def totals_as_published(lines: DataFrame, dimension: DataFrame, identity=LINE_IDENTITY,
                        version: str = "modified_date", gas: str = MEASURED_GAS) -> DataFrame:
    """Each country's yearly total as it stood after every publication day.

    ``lines`` are delivered lines; those of ``gas`` and a known country count.
    On a day each line counts once, with the newest version published by its end
    (UTC). One row per country, year and day with a publication: the total then,
    and the one before that day (null on the first). Null and NaN quantities
    count as missing, so they take back an earlier number; a total without any is 0.

    Plan: the newest version per line and day, then what each replaces; those
    differences add up per country, year and day, and a running sum over the few
    days gives the totals. Sums are decimal, so that a huge number taken back
    later leaves nothing behind.
    """
    codes = dimension.select(F.col("country_code").alias("iso3_country"))
    known = (lines.where(F.col("gas") == F.lit(gas))
             .join(broadcast_if_small(codes), "iso3_country", "left_semi"))
    # end_time decides between versions of one instant, as in latest_revisions
    newest = known.groupBy(*identity, utc_date(version).alias("published_on")).agg(
        F.max(F.struct(version, "end_time", "emissions_quantity"))["emissions_quantity"].alias("__q"))
    quantity = present("__q")
    finite = F.abs(quantity) < F.lit(_EXACT_LIMIT)
    parts = newest.select(
        *identity, "published_on",
        F.when(finite, quantity).otherwise(F.lit(0.0)).cast("decimal(38,12)").alias("exact"),
        (~finite & (quantity > 0)).cast("int").alias("above"), (~finite & (quantity < 0)).cast("int").alias("below"))
    replaced = Window.partitionBy(*identity).orderBy("published_on")
    names = ("exact", "above", "below")
    zero = {n: F.lit(0).cast(parts.schema[n].dataType) for n in names}
    changes = parts.select(
        F.col("iso3_country").alias("country_code"), utc_year("start_time").alias("year"), "published_on",
        *[(F.coalesce(n, zero[n]) - F.coalesce(F.lag(n).over(replaced), zero[n])).alias(n) for n in names])
    days = changes.groupBy("country_code", "year", "published_on").agg(*[F.sum(n).alias(n) for n in names])
    order = Window.partitionBy("country_code", "year").orderBy("published_on")
    exact, above, below = (F.sum(n).over(order) for n in names)
    infinity = F.lit(float("inf"))
    total = (F.when((above > 0) & (below > 0), F.lit(float("nan"))).when(above > 0, infinity)
             .when(below > 0, -infinity).otherwise(exact.cast("double")))
    totals = days.select("country_code", "year", "published_on", total.alias("co2"))
    return totals.withColumn("previous_co2", F.lag("co2").over(order))


def merge_latest(current: DataFrame | None, incoming: DataFrame, identity=LINE_IDENTITY,
                 version: str = "modified_date") -> DataFrame:
    """Upsert ``incoming`` into ``current``: new identities are inserted, newer
    versions replace stored ones and older versions are ignored."""
    cols = list(EMISSION_FIELDS) if current is None else current.columns
    both = incoming.select(*cols) if current is None else current.unionByName(incoming.select(*cols))
    return latest_revisions(both, identity, version)


def upsert_current_lines(incoming: DataFrame, table: str, identity=LINE_IDENTITY,
                         version: str = "modified_date") -> DataFrame:
    """Merge ``incoming`` lines into the versioned current-lines ``table``.

    The table is partitioned by the UTC year of start_time. Only the years
    the incoming lines fall in are read (newest finished version of each),
    merged and written as the next version; other years are not touched, so
    a late batch for one year costs one year's rewrite, not the table's. The
    whole table is returned, read back. A failed run leaves the previous
    versions as the newest finished ones.
    """
    spark = incoming.sparkSession
    cols = list(EMISSION_FIELDS)
    tagged = incoming.select(*cols).withColumn(LINE_YEAR, utc_year("start_time"))
    # One small row per calendar year the batch touches.
    touched = {NO_YEAR if y is None else str(y) for (y,) in tagged.select(LINE_YEAR).distinct().collect()}
    current = versions.read_latest_partitions(spark, table, LINE_YEAR, touched)
    both = tagged if current is None else current.select(*tagged.columns).unionByName(tagged)
    merged = latest_revisions(both, identity, version)
    n = versions.next_version(spark, table)
    versions.publish(merged, table, n, partition_by=[LINE_YEAR])
    return versions.read_latest_partitions(spark, table, LINE_YEAR).select(*cols)
