"""Parquet tables stored one per name under a folder, and the table writer."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from emiscope.sources.schemas import COUNTRY_INCOME_SCHEMA, EMISSION_SCHEMA

EMISSION_RECORDS = "emission_records"
COUNTRY_INCOME = "country_income"
GDP_BY_YEAR = "gdp_by_year"
POPULATION_BY_YEAR = "population_by_year"
ADMIN_BOUNDARIES = "admin_boundaries"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str, schema=None) -> DataFrame:
    """Read the Parquet table ``name`` stored under ``folder``.

    Only the columns a plan uses are read, and filters on plain columns are
    pushed into the scan by Catalyst. A declared ``schema`` skips reading
    file footers to infer one.
    """
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(table_path(folder, name))


class Tables:
    """The input tables of one folder, read lazily."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def emission_records(self) -> DataFrame:
        return read_table(self.spark, self.folder, EMISSION_RECORDS, EMISSION_SCHEMA)

    def country_income(self) -> DataFrame:
        return read_table(self.spark, self.folder, COUNTRY_INCOME, COUNTRY_INCOME_SCHEMA)

    def gdp_by_year(self) -> DataFrame:
        return read_table(self.spark, self.folder, GDP_BY_YEAR)

    def population_by_year(self) -> DataFrame:
        return read_table(self.spark, self.folder, POPULATION_BY_YEAR)

    def admin_boundaries(self) -> DataFrame:
        return read_table(self.spark, self.folder, ADMIN_BOUNDARIES)


OPEN_WRITERS = "spark.sql.maxConcurrentOutputFileWriters"


@contextmanager
def unsorted_writes(spark: SparkSession, values: int = 2) -> Iterator[None]:
    """Writes partitioned by a column of at most ``values`` values keep one file open for each.

    Otherwise Spark sorts all rows of a task by that column first, which takes
    memory in proportion to the task's input.
    """
    before = spark.conf.get(OPEN_WRITERS, None)
    # Spark sorts what is left once this many files are open
    spark.conf.set(OPEN_WRITERS, str(values + 1))
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(OPEN_WRITERS)
        else:
            spark.conf.set(OPEN_WRITERS, before)


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None,
                mode: str = "errorifexists") -> DataFrame:
    """Write ``df`` as a Parquet table and return the table read back.

    Reading back cuts the lineage: later plans start from the written files,
    and a lost executor only costs re-reading them. ``partition_by`` lays out
    one folder per value (for example per year) so readers prune by it.
    """
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    # the frame's own schema: a partitioned write of no rows leaves no file to infer from
    back = df.sparkSession.read.schema(df.schema).parquet(path)
    return back.select(*df.columns)
