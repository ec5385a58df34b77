"""Data-quality reports over raw emission lines and the country metadata."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emiscope.functions.categories import INCOME_LEVELS, KNOWN_GASES, KNOWN_SECTORS, level_position
from emiscope.functions.numeric import is_finite
from emiscope.functions.sums import safe_sum
from emiscope.functions.text import clean_header_names, wrap_words
from emiscope.operators.joins import broadcast_if_small
from emiscope.plans.fact import MEASURED_GAS
from emiscope.sources.schemas import DELIVERY_SUFFIX, EMISSION_FIELDS

# Reasons a raw line is quarantined, in check order.
REASONS = ("bad_file_name", "unknown_country", "unknown_sector", "unknown_gas", "bad_quantity")

# Steps of the fact build that can drop a line, in order, then the survivors.
DROP_STEPS = ("file_pattern", "other_gas", "no_country", "kept")


def _with_known_country(records: DataFrame, dimension: DataFrame) -> DataFrame:
    """Add ``__known``: whether iso3_country is a code of the dimension.

    The dimension's codes are broadcast after a size check, so the lines are
    not shuffled.
    """
    codes = dimension.select(F.col("country_code").alias("__code")).distinct()
    codes = codes.withColumn("__known", F.lit(True))
    joined = records.join(broadcast_if_small(codes),
                          records["iso3_country"] == F.col("__code"), "left")
    return joined.withColumn("__known", F.coalesce(F.col("__known"), F.lit(False))).drop("__code")


def line_checks(records: DataFrame, dimension: DataFrame, suffix: str = DELIVERY_SUFFIX):
    """Boolean failure columns, one per reason, for each raw line."""
    q = F.col("emissions_quantity")
    return {
        "bad_file_name": ~F.coalesce(F.col("source_file").endswith(suffix), F.lit(False)),
        "unknown_country": ~F.col("__known"),
        "unknown_sector": ~F.coalesce(
            F.col("original_inventory_sector").isin(*KNOWN_SECTORS), F.lit(False)),
        "unknown_gas": ~F.coalesce(F.col("gas").isin(*KNOWN_GASES), F.lit(False)),
        "bad_quantity": q.isNotNull() & (~is_finite(q) | (q < 0)),
    }


def flag_lines(records: DataFrame, dimension: DataFrame) -> DataFrame:
    """Every raw line with ``reasons``: the array of checks it fails (maybe empty)."""
    known = _with_known_country(records.select(*EMISSION_FIELDS), dimension)
    checks = line_checks(known, dimension)
    reasons = F.filter(F.array(*[F.when(cond, F.lit(name)) for name, cond in checks.items()]),
                       lambda r: r.isNotNull())
    return known.select(*EMISSION_FIELDS, reasons.alias("reasons"))


def quarantine_rows(flagged: DataFrame) -> DataFrame:
    """One row per line and failed check, with its reason."""
    return flagged.select(*EMISSION_FIELDS, F.explode("reasons").alias("reason"))


def clean_rows(flagged: DataFrame) -> DataFrame:
    """The lines that pass every check, with the input columns only."""
    return flagged.where(F.size("reasons") == 0).select(*EMISSION_FIELDS)


# Values of the status column of the split lines table.
CLEAN, QUARANTINED = "clean", "quarantine"


def split_rows(flagged: DataFrame, status: str = "status") -> DataFrame:
    """Clean and quarantined lines in one table, told apart by ``status``.

    A clean line appears once with a null reason; a failing line once per
    failed check with that reason. Written partitioned by ``status``, both
    tables come from one scan of the lines and one write.
    """
    reason = F.explode_outer("reasons").alias("reason")
    rows = flagged.select(*EMISSION_FIELDS, reason)
    return rows.withColumn(status, F.when(F.col("reason").isNull(), F.lit(CLEAN))
                           .otherwise(F.lit(QUARANTINED)))


def validate_emission_records(records: DataFrame, dimension: DataFrame) -> DataFrame:
    """Every raw line that fails a check, once per failed check."""
    return quarantine_rows(flag_lines(records, dimension))


def fact_drop_audit(records: DataFrame, dimension: DataFrame,
                    suffix: str = DELIVERY_SUFFIX) -> DataFrame:
    """Lines and quantity lost at each fact-building step; all steps listed."""
    known = _with_known_country(
        records.select("iso3_country", "gas", "source_file", "emissions_quantity"), dimension)
    step = (F.when(~F.coalesce(F.col("source_file").endswith(suffix), F.lit(False)),
                   F.lit(DROP_STEPS[0]))
             .when(~F.coalesce(F.col("gas") == F.lit(MEASURED_GAS), F.lit(False)),
                   F.lit(DROP_STEPS[1]))
             .when(~F.col("__known"), F.lit(DROP_STEPS[2]))
             .otherwise(F.lit(DROP_STEPS[3])))
    counted = (known.groupBy(step.alias("step"))
               .agg(F.count(F.lit(1)).alias("n_rows"), safe_sum("emissions_quantity").alias("quantity")))
    spark = records.sparkSession
    steps = spark.createDataFrame([(s,) for s in DROP_STEPS], "step string")
    out = steps.join(counted, "step", "left")
    return out.select("step", F.coalesce("n_rows", F.lit(0)).cast("long").alias("n_rows"),
                      F.coalesce("quantity", F.lit(0.0)).alias("quantity"))


def unmatched_country_codes(records: DataFrame, dimension: DataFrame,
                            suffix: str = DELIVERY_SUFFIX) -> DataFrame:
    """CO2 delivery codes missing from the dimension, with lines and tonnes."""
    lines = (records.where(F.col("source_file").endswith(suffix)
                           & (F.col("gas") == F.lit(MEASURED_GAS)))
             .select("iso3_country", "emissions_quantity"))
    known = _with_known_country(lines, dimension)
    return (known.where(~F.col("__known")).groupBy("iso3_country")
            .agg(F.count(F.lit(1)).alias("n_rows"), safe_sum("emissions_quantity").alias("co2")))


def income_group_order(country_income: DataFrame) -> DataFrame:
    """Each income-group value (null included) with its fixed position and count."""
    counts = country_income.groupBy("income_group").agg(F.count(F.lit(1)).alias("n_codes"))
    return counts.select("income_group", level_position("income_group", INCOME_LEVELS)
                         .alias("income_order"), "n_codes")


def region_label_wrap(dimension: DataFrame, width: int = 10) -> DataFrame:
    """Each distinct region of the dimension with its wrapped display label."""
    regions = dimension.select("region").distinct()
    return regions.select("region", wrap_words("region", width).alias("region_label"))


def header_name_report(tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, position, raw_name, clean_name) for each table's header.

    Only the schemas are read; the rows of the tables are not scanned.
    """
    rows = []
    for table, df in tables.items():
        raw = df.columns
        for pos, (r, c) in enumerate(zip(raw, clean_header_names(raw)), start=1):
            rows.append((table, pos, r, c))
    spark = next(iter(tables.values())).sparkSession
    return spark.createDataFrame(
        rows, "table_name string, position int, raw_name string, clean_name string")
