"""Entry points: one function per named job, taking a session and a folder.

``data_dir`` holds the input tables as Parquet, one per name:
``emission_records``, ``country_income``, ``gdp_by_year``,
``population_by_year`` and ``admin_boundaries``. Each function builds the plan from those tables and
returns the resulting DataFrame. Small jobs may run while a plan is built, to
check the size of a dimension or to store per-group aggregates. Jobs that keep a table
for later use write it under ``output_dir`` (by default a fresh folder under
the session's checkpoint folder) and return the table read back.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emiscope import sources
from emiscope.operators import drop_range, select_range, sort_series
from emiscope.plans import analyses as A
from emiscope.plans import indicators as I
from emiscope.plans import maps as M
from emiscope.plans import outlook
from emiscope.plans import quality as Q
from emiscope.plans import series as S
from emiscope.plans.dimension import country_dimension, country_key_check as _key_check, values_by_year
from emiscope.plans.fact import FACT_COLUMNS, delivered_lines, emission_fact, sector_label_map as _sectors
from emiscope.plans.grid import gridded_emissions as _gridded_emissions
from emiscope.plans.peers import country_peer_groups as _country_peer_groups
from emiscope.plans.points import CHARTS, chart_points
from emiscope.plans.revisions import latest_revisions, revision_impact as _revision_impact
from emiscope.plans.revisions import totals_as_published as _totals_as_published, upsert_current_lines
from emiscope.session import fresh_output_dir
from emiscope.sources.schemas import EMISSION_FIELDS
from emiscope.sources.tables import Tables, unsorted_writes, write_table


def _dimension(t: Tables) -> DataFrame:
    return country_dimension(t.country_income(), t.gdp_by_year())


def load_fact(spark: SparkSession, data_dir: str, years=None, carry=()) -> DataFrame:
    """The fact table F built from the raw tables of ``data_dir``."""
    t = Tables(spark, data_dir)
    return emission_fact(t.emission_records(), _dimension(t), years=years, carry=carry)


def _out(spark: SparkSession, output_dir: str | None, label: str) -> str:
    return output_dir or fresh_output_dir(spark, label)


# Building blocks ------------------------------------------------------------

def build_country_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per country with name, 2022 GDP, region and income group."""
    return _dimension(Tables(spark, data_dir))


def build_emission_fact(spark: SparkSession, data_dir: str,
                        output_dir: str | None = None) -> DataFrame:
    """Write the fact table, partitioned by year, and return it read back."""
    fact = load_fact(spark, data_dir)
    return write_table(fact, _out(spark, output_dir, "emission_fact"), partition_by=["year"])


def latest_revision_upsert(spark: SparkSession, data_dir: str,
                           output_dir: str | None = None) -> DataFrame:
    """Merge every delivered line into the current-lines table and return it.

    ``output_dir`` names the versioned current-lines table; merging into an
    existing table inserts new identities, replaces older versions of a line
    and ignores versions older than the stored one.
    """
    lines = delivered_lines(Tables(spark, data_dir).emission_records())
    return upsert_current_lines(lines, _out(spark, output_dir, "current_lines"))


def revision_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """CO2 per country and year over all delivered lines beside the newest versions only."""
    t = Tables(spark, data_dir)
    return _revision_impact(delivered_lines(t.emission_records()), _dimension(t))


def totals_as_published(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each country's yearly CO2 total as it stood after every publication day."""
    t = Tables(spark, data_dir)
    return _totals_as_published(delivered_lines(t.emission_records()), _dimension(t))


def build_emission_fact_current(spark: SparkSession, data_dir: str,
                                output_dir: str | None = None) -> DataFrame:
    """The fact table of the newest version of each line, written and read back."""
    t = Tables(spark, data_dir)
    current = latest_revisions(delivered_lines(t.emission_records()))
    fact = emission_fact(current, _dimension(t))
    return write_table(fact, _out(spark, output_dir, "emission_fact_current"),
                       partition_by=["year"])


def country_year_totals(spark: SparkSession, data_dir: str,
                        output_dir: str | None = None) -> DataFrame:
    """Write total, row count and log total per country and year."""
    totals = A.country_year_totals(load_fact(spark, data_dir))
    return write_table(totals, _out(spark, output_dir, "country_year_totals"))


def country_type_year_totals(spark, data_dir):
    return A.country_type_year_totals(load_fact(spark, data_dir))


def country_year_wide(spark, data_dir):
    return A.country_year_wide(load_fact(spark, data_dir))


def gdp_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """The wide GDP table as one row per code and year column, nulls kept."""
    return values_by_year(Tables(spark, data_dir).gdp_by_year(), "gdp")


# Totals ---------------------------------------------------------------------

def total_for_year(spark, data_dir, year: int = A.FIGURE_YEAR):
    return A.total_for_year(load_fact(spark, data_dir, years=[year]), year)


def total_by_type(spark, data_dir):
    return A.total_by_type(load_fact(spark, data_dir))


def yearly_total(spark, data_dir):
    return A.yearly_total(load_fact(spark, data_dir))


def yearly_by_type(spark, data_dir):
    return A.yearly_by_type(load_fact(spark, data_dir))


def yearly_by_income_type(spark, data_dir):
    return A.yearly_by_income_type(load_fact(spark, data_dir))


def yearly_by_region_type(spark, data_dir):
    return A.yearly_by_region_type(load_fact(spark, data_dir))


def yearly_non_road(spark, data_dir):
    return A.yearly_non_road(load_fact(spark, data_dir))


def aviation_split(spark, data_dir):
    return A.aviation_split(load_fact(spark, data_dir))


def totals_by_arrival_day(spark, data_dir):
    return A.totals_by_arrival_day(load_fact(spark, data_dir, carry=("created_date",)))


# Rankings -------------------------------------------------------------------

def top_emitters(spark, data_dir, year: int = A.FIGURE_YEAR, n: int = A.TOP_N):
    return A.top_emitters(load_fact(spark, data_dir, years=[year]), year, n)


def top_emitters_by_year(spark, data_dir, n: int = A.TOP_N):
    return A.top_emitters_by_year(load_fact(spark, data_dir), n)


def top_emitters_by_code(spark, data_dir, year: int = A.FIGURE_YEAR, n: int = A.TOP_N):
    return A.top_emitters_by_code(load_fact(spark, data_dir, years=[year]), year, n)


def top_emitters_by_type(spark, data_dir, year: int = A.FIGURE_YEAR, n: int = A.TOP_N):
    return A.top_emitters_by_type(load_fact(spark, data_dir, years=[year]), year, n)


def largest_increases(spark, data_dir, year: int = A.FIGURE_YEAR, n: int = A.TOP_N):
    return A.largest_increases(load_fact(spark, data_dir, years=[year - 1, year]), year, n)


# Distributions --------------------------------------------------------------

def distribution_by_income(spark, data_dir, year: int = A.FIGURE_YEAR):
    return A.distribution_by_income(load_fact(spark, data_dir, years=[year]), year)


def distribution_by_region(spark, data_dir, year: int = A.FIGURE_YEAR):
    return A.distribution_by_region(load_fact(spark, data_dir, years=[year]), year)


def box_outliers_by_income(spark, data_dir, year: int = A.FIGURE_YEAR):
    return A.box_outliers_by(load_fact(spark, data_dir, years=[year]), "income_group", year)


def box_outliers_by_region(spark, data_dir, year: int = A.FIGURE_YEAR):
    return A.box_outliers_by(load_fact(spark, data_dir, years=[year]), "region", year)


def approx_distribution_by_income(spark, data_dir, year: int = A.FIGURE_YEAR):
    q = A.approx_distribution(load_fact(spark, data_dir, years=[year]), "income_group", year)
    return q.select("income_group", A.income_order(), "n", "q1", "median", "q3")


def approx_distribution_by_region(spark, data_dir, year: int = A.FIGURE_YEAR):
    return A.approx_distribution(load_fact(spark, data_dir, years=[year]), "region", year)


def approx_median_by_country_type(spark, data_dir):
    return A.approx_median_by_country_type(load_fact(spark, data_dir))


# People, GDP and land -------------------------------------------------------

def emissions_per_capita(spark, data_dir):
    t = Tables(spark, data_dir)
    return I.emissions_per_capita(load_fact(spark, data_dir), _population(t))


def emission_change_drivers(spark, data_dir):
    t = Tables(spark, data_dir)
    return I.emission_change_drivers(load_fact(spark, data_dir), values_by_year(t.gdp_by_year(), "gdp"), _population(t))


def _population(t: Tables) -> DataFrame:
    return values_by_year(t.population_by_year(), "population", "bigint").drop("country_name")


def gdp_elasticity_by_type(spark, data_dir, year: int = A.FIGURE_YEAR):
    return I.gdp_elasticity_by_type(load_fact(spark, data_dir, years=[year]), year)


def emission_density(spark, data_dir, year: int = A.FIGURE_YEAR):
    shapes = Tables(spark, data_dir).admin_boundaries()
    return I.emission_density(load_fact(spark, data_dir, years=[year]), shapes, year)


def gridded_emissions(spark, data_dir, year: int = A.FIGURE_YEAR):
    shapes = Tables(spark, data_dir).admin_boundaries()
    return _gridded_emissions(load_fact(spark, data_dir, years=[year]), shapes, year)


# Series of single sources ---------------------------------------------------

def complete_monthly_series(spark, data_dir):
    return S.complete_monthly_series(delivered_lines(Tables(spark, data_dir).emission_records()))


def clean_monthly_panel(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write the monthly CO2 per country and transport type from trusted lines; return it read back."""
    t = Tables(spark, data_dir)
    return write_table(S.clean_monthly_panel(t.emission_records(), _dimension(t)), _out(spark, output_dir, "monthly_panel"))


def seasonally_adjusted_series(spark, data_dir):
    return S.seasonally_adjusted(clean_monthly_panel(spark, data_dir))


def emission_inequality(spark, data_dir):
    t = Tables(spark, data_dir)
    return I.emission_inequality(clean_monthly_panel(spark, data_dir), _population(t), _dimension(t))


def country_peer_groups(spark, data_dir, year: int = A.FIGURE_YEAR):
    return _country_peer_groups(clean_monthly_panel(spark, data_dir), year)


def _measured_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """The measured months of every source, stored: what follows reads them more than once."""
    months = complete_monthly_series(spark, data_dir).where(~F.col("estimated")).drop("estimated")
    return write_table(months, fresh_output_dir(spark, "monthly_series"))


def source_forecast(spark, data_dir, start=outlook.FORECAST_START):
    return outlook.source_forecast(_measured_months(spark, data_dir), start)


def source_level_shifts(spark, data_dir):
    return outlook.source_level_shifts(complete_monthly_series(spark, data_dir).where(~F.col("estimated")))


def scale_error_lines(spark: SparkSession, data_dir: str, output_dir: str | None = None,
                      factor: float = S.SCALE_FACTOR) -> DataFrame:
    """Write lines far too large for their series apart from all others; return them.

    The lines table under ``output_dir`` is partitioned by status, ``quarantine``
    or ``clean``, so one pass writes both.
    """
    lines = delivered_lines(Tables(spark, data_dir).emission_records())
    judged = S.with_typical_quantity(lines, factor)
    status = F.when(F.col("typical").isNotNull(), Q.QUARANTINED).otherwise(Q.CLEAN).alias("status")
    with unsorted_writes(spark):
        stored = write_table(judged.select("*", status), f"{_out(spark, output_dir, 'scale')}/lines", partition_by=["status"])
    return stored.where(F.col("status") == Q.QUARANTINED).drop("status")


# GDP and maps ---------------------------------------------------------------

def emission_intensity(spark, data_dir, year: int = A.FIGURE_YEAR):
    return A.emission_intensity(load_fact(spark, data_dir, years=[year]), year)


def sector_share_by_region(spark, data_dir):
    return A.sector_share_by_region(load_fact(spark, data_dir))


def gdp_growth_vs_emission_change(spark, data_dir):
    t = Tables(spark, data_dir)
    fact = emission_fact(t.emission_records(), _dimension(t))
    return A.gdp_growth_vs_emission_change(fact, values_by_year(t.gdp_by_year(), "gdp"))


def monthly_profile(spark, data_dir):
    fact = load_fact(spark, data_dir, carry=("start_time", "temporal_granularity"))
    return A.monthly_profile(fact)


def gdp_vs_sector_emissions(spark, data_dir, year: int = A.FIGURE_YEAR):
    return A.gdp_vs_sector_emissions(load_fact(spark, data_dir, years=[year]), year)


def gdp_vs_country_emissions(spark, data_dir, year: int = A.FIGURE_YEAR):
    return A.gdp_vs_country_emissions(load_fact(spark, data_dir, years=[year]), year)


def map_table(spark, data_dir, year: int = 2022):
    t = Tables(spark, data_dir)
    return M.map_table(load_fact(spark, data_dir, years=[year]), t.admin_boundaries(), year)


def map_bins_by_year(spark, data_dir, years=M.SERIES_YEARS):
    t = Tables(spark, data_dir)
    return M.map_bins_by_year(load_fact(spark, data_dir, years=years), t.admin_boundaries(), years)


# Changes --------------------------------------------------------------------

def change_by_type(spark, data_dir):
    return A.change_by_type(load_fact(spark, data_dir))


def change_by_type_income(spark, data_dir):
    return A.change_by_type_income(load_fact(spark, data_dir))


def change_by_country_type(spark, data_dir):
    return A.change_by_country_type(load_fact(spark, data_dir))


def change_by_region_type(spark, data_dir):
    return A.change_by_region_type(load_fact(spark, data_dir))


def recent_change_by_region(spark, data_dir, years=A.RECENT_YEARS):
    # Every group of the whole fact table gets a row, so all years are read.
    return A.recent_change_by_region(load_fact(spark, data_dir), years)


def recent_change_by_country(spark, data_dir, years=A.RECENT_YEARS):
    return A.recent_change_by_country(load_fact(spark, data_dir), years)


def change_vs_gdp(spark, data_dir):
    return A.change_vs_gdp(load_fact(spark, data_dir))


def change_total(spark, data_dir):
    return A.change_total(load_fact(spark, data_dir))


def change_by_type_long(spark, data_dir):
    return A.change_by_type_long(load_fact(spark, data_dir))


def change_by_country_window(spark, data_dir):
    return A.change_by_country_window(load_fact(spark, data_dir))


def missing_year_report(spark, data_dir):
    return A.missing_year_report(load_fact(spark, data_dir))


# Quality --------------------------------------------------------------------

def validate_emission_records(spark: SparkSession, data_dir: str,
                              output_dir: str | None = None) -> DataFrame:
    """Write failing lines (once per reason) and passing lines; return the failing ones.

    One scan and one write: the lines table under ``output_dir`` is
    partitioned by status, so ``status=clean`` holds the passing lines (reason
    null) and ``status=quarantine`` one row per line and failed check.
    """
    t = Tables(spark, data_dir)
    flagged = Q.flag_lines(t.emission_records(), _dimension(t))
    root = _out(spark, output_dir, "validation")
    with unsorted_writes(spark):
        lines = write_table(Q.split_rows(flagged), f"{root}/lines", partition_by=["status"])
    quarantined = lines.where(F.col("status") == F.lit(Q.QUARANTINED))
    return quarantined.select(*EMISSION_FIELDS, "reason")


def fact_drop_audit(spark, data_dir):
    t = Tables(spark, data_dir)
    return Q.fact_drop_audit(t.emission_records(), _dimension(t))


def unmatched_country_codes(spark, data_dir):
    t = Tables(spark, data_dir)
    return Q.unmatched_country_codes(t.emission_records(), _dimension(t))


def country_key_check(spark, data_dir):
    t = Tables(spark, data_dir)
    return _key_check(t.country_income(), t.gdp_by_year())


def income_group_order(spark, data_dir):
    return Q.income_group_order(Tables(spark, data_dir).country_income())


def region_label_wrap(spark, data_dir):
    return Q.region_label_wrap(_dimension(Tables(spark, data_dir)))


def sector_label_map(spark, data_dir):
    return _sectors(Tables(spark, data_dir).emission_records())


def clean_header_names(spark, data_dir):
    t = Tables(spark, data_dir)
    return Q.header_name_report({"country_income": t.country_income(),
                                 "gdp_by_year": t.gdp_by_year(),
                                 "admin_boundaries": t.admin_boundaries()})


# The whole chain ------------------------------------------------------------

FIGURES = {
    "total_for_year": A.total_for_year,
    "total_by_type": A.total_by_type,
    "yearly_total": A.yearly_total,
    "yearly_by_type": A.yearly_by_type,
    "yearly_by_income_type": A.yearly_by_income_type,
    "yearly_by_region_type": A.yearly_by_region_type,
    "yearly_non_road": A.yearly_non_road,
    "top_emitters": A.top_emitters,
    "distribution_by_income": A.distribution_by_income,
    "distribution_by_region": A.distribution_by_region,
    "box_outliers_by_income": lambda fact: A.box_outliers_by(fact, "income_group"),
    "box_outliers_by_region": lambda fact: A.box_outliers_by(fact, "region"),
    "gdp_vs_sector_emissions": A.gdp_vs_sector_emissions,
    "gdp_vs_country_emissions": A.gdp_vs_country_emissions,
    "change_by_type": A.change_by_type,
    "change_by_type_income": A.change_by_type_income,
    "recent_change_by_region": A.recent_change_by_region,
    "change_by_type_long": A.change_by_type_long,
    "change_vs_gdp": A.change_vs_gdp,
    "aviation_split": A.aviation_split,
    "change_total": A.change_total,
    "emission_intensity": A.emission_intensity,
    "sector_share_by_region": A.sector_share_by_region,
}


def figure_from_fact(spark: SparkSession, name: str, fact_dir: str) -> DataFrame:
    """The figure table ``name``, a key of FIGURES, from a stored fact table.

    ``fact_dir`` holds what :func:`build_emission_fact` or the fact stream
    wrote. It is partitioned by year, so a one-year figure reads one folder.
    """
    return FIGURES[name](spark.read.parquet(fact_dir))


def _store_figures(lines: DataFrame, dimension: DataFrame, shapes: DataFrame, root: str, parallel: int,
                   names=None) -> dict[str, DataFrame]:
    """Store the fact table, then the named figures (all by default) from it; every table read back."""
    fact = write_table(emission_fact(lines, dimension), f"{root}/emission_fact", partition_by=["year"])
    figures = FIGURES | {"map_table": lambda f: M.map_table(f, shapes)}
    names = list(figures) if names is None else list(names)

    def store(name: str) -> DataFrame:
        return write_table(figures[name](fact), f"{root}/{name}")

    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        return {"emission_fact": fact} | dict(zip(names, pool.map(store, names)))


def _written(tables: dict[str, DataFrame], root: str) -> DataFrame:
    counts = [df.groupBy().count().select(F.lit(n).alias("figure"), F.lit(f"{root}/{n}").alias("path"),
                                          F.col("count").alias("n_rows")) for n, df in tables.items()]
    return reduce(DataFrame.unionByName, counts)


def _from_files(spark: SparkSession, deliveries: str, country_income: str, gdp_by_year: str,
                admin_boundaries: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Emission lines, country dimension and map features of the delivered files."""
    # the notes and display names that follow the income group aren't needed
    income = select_range(sources.read_metadata_csv(spark, country_income), "country_code", "income_group")
    gdp = drop_range(sources.read_gdp_csv(spark, gdp_by_year), "indicator_name", "indicator_code")
    return (sources.read_emission_files(spark, deliveries), country_dimension(income, gdp),
            sources.read_boundary_features(spark, admin_boundaries))


def refresh_all_figures(spark: SparkSession, data_dir: str,
                        output_dir: str | None = None, parallel: int = 4) -> DataFrame:
    """Build and store the fact table once, then write every figure table.

    The fact table is written partitioned by year, so the one-year figures
    read a single partition. The figure tables are small and independent, so
    up to ``parallel`` of them are written at once to keep the executors busy.
    Returns (figure, path, n_rows) per written table.
    """
    t = Tables(spark, data_dir)
    root = _out(spark, output_dir, "figures")
    return _written(_store_figures(t.emission_records(), _dimension(t), t.admin_boundaries(), root, parallel), root)


def refresh_from_files(spark: SparkSession, deliveries: str, country_income: str, gdp_by_year: str,
                       admin_boundaries: str, output_dir: str | None = None, parallel: int = 4) -> DataFrame:
    """:func:`refresh_all_figures` straight from the delivered files.

    ``deliveries`` is the root of the emission CSV files, the others are the
    country metadata CSV, the GDP CSV with its preamble and the map features
    as line-delimited GeoJSON.
    """
    root = _out(spark, output_dir, "figures")
    files = _from_files(spark, deliveries, country_income, gdp_by_year, admin_boundaries)
    return _written(_store_figures(*files, root, parallel), root)


# Tables behind the box plots: their statistics and their single points.
BOX_TABLES = ("distribution_by_income", "distribution_by_region", "box_outliers_by_income", "box_outliers_by_region")


def chart_points_from_files(spark: SparkSession, deliveries: str, country_income: str, gdp_by_year: str,
                            admin_boundaries: str, output_dir: str | None = None, parallel: int = 4) -> DataFrame:
    """From the delivered files to the points of the final charts and the map.

    Takes files as :func:`refresh_from_files` does. Under ``output_dir`` it
    stores the fact table once, from it the table of every chart and box plot,
    and the points of all charts in drawing order, which it returns.
    """
    root = _out(spark, output_dir, "charts")
    files = _from_files(spark, deliveries, country_income, gdp_by_year, admin_boundaries)
    tables = _store_figures(*files, root, parallel, [*CHARTS, *BOX_TABLES])
    return write_table(sort_series(chart_points(tables), ["figure", "panel", "series", "x"]), f"{root}/chart_points")
