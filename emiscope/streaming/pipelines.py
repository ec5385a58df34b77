"""Structured Streaming versions of the fact load, totals and quarantine.

Emission lines arrive as files in a landing folder, in any batches and with
lines for old years arriving late. Every query keeps its progress in a
checkpoint folder, so a stopped or failed query resumes where it stopped
without losing or repeating a line:

* the fact refresh appends to a Parquet file sink, whose commit log makes
  appends exactly-once;
* totals are kept in Spark's state store (no watermark, so late lines always
  update their year) and each micro-batch publishes a new snapshot version of
  the small totals table;
* the quarantine writes each micro-batch's failing and passing lines to a
  folder named after the batch id, replacing a partial attempt on re-run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from emiscope.functions.numeric import in_billions, ln_positive
from emiscope.functions.sums import partial_sum
from emiscope.operators.aggregate import top_n_with_ties
from emiscope.plans import quality
from emiscope.plans.fact import emission_fact
from emiscope.sources.schemas import EMISSION_SCHEMA
from emiscope.sources import versions
from emiscope.sources.tables import unsorted_writes

STATUS = "status"


def read_emission_stream(spark: SparkSession, landing: str,
                         files_per_batch: int | None = None) -> DataFrame:
    """Emission lines as a stream of the Parquet files dropped into ``landing``."""
    reader = spark.readStream.schema(EMISSION_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing)


def _trigger(writer, available_now: bool):
    return writer.trigger(availableNow=True) if available_now else writer


def start_fact_refresh(lines: DataFrame, dimension: DataFrame, fact_path: str,
                       checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append the fact rows of newly arrived lines to the fact table.

    The dimension is static and broadcast; the join and the recode run inside
    the micro-batch, and the file sink records which batches it committed.
    The table is partitioned by year like the batch fact table, so one-year
    figures read only their year's folder.
    """
    fact = emission_fact(lines, dimension)
    writer = (fact.writeStream.format("parquet").outputMode("append").partitionBy("year")
              .option("path", fact_path).option("checkpointLocation", checkpoint))
    return _trigger(writer, available_now).start()


def _yearly_by_type_state(lines: DataFrame, dimension: DataFrame) -> DataFrame:
    fact = emission_fact(lines, dimension)
    return fact.groupBy("type", "year").agg(partial_sum("co2").alias("co2_sum"))


def start_yearly_by_type(lines: DataFrame, dimension: DataFrame, table: str,
                         checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep total CO2 per type and year current; publish the whole table each batch."""
    state = _yearly_by_type_state(lines, dimension)

    def publish(batch: DataFrame, batch_id: int) -> None:
        out = batch.select("type", "year",
                           in_billions(F.coalesce("co2_sum", F.lit(0.0))).alias("co2_gt"))
        versions.publish(out, table, batch_id)

    writer = (state.writeStream.outputMode("complete").foreachBatch(publish)
              .option("checkpointLocation", checkpoint))
    return _trigger(writer, available_now).start()


COUNTRY_YEAR_SCHEMA = "country_code string, year int, co2 double, n_rows bigint, log_co2 double"


def start_country_year_totals(lines: DataFrame, dimension: DataFrame, table: str,
                              checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Upsert the changed country-year totals into the totals table each batch.

    The state store emits only the groups a batch changed (update mode); they
    replace their rows in the previous version of the table.
    """
    fact = emission_fact(lines, dimension)
    state = fact.groupBy("country_code", "year").agg(
        partial_sum("co2").alias("co2_sum"), F.count(F.lit(1)).alias("n_rows"))
    spark = lines.sparkSession

    def upsert(batch: DataFrame, batch_id: int) -> None:
        changed = batch.select("country_code", "year",
                               F.coalesce("co2_sum", F.lit(0.0)).alias("co2"), "n_rows")
        changed = changed.withColumn("log_co2", ln_positive("co2"))
        previous = versions.read_before(spark, table, batch_id)
        if previous is None:
            merged = changed
        else:
            kept = previous.join(changed.select("country_code", "year"),
                                 ["country_code", "year"], "left_anti")
            merged = kept.unionByName(changed)
        versions.publish(merged, table, batch_id)

    writer = (state.writeStream.outputMode("update").foreachBatch(upsert)
              .option("checkpointLocation", checkpoint))
    return _trigger(writer, available_now).start()


def start_top_emitters(lines: DataFrame, dimension: DataFrame, table: str, checkpoint: str,
                       year: int = 2022, n: int = 10,
                       available_now: bool = True) -> StreamingQuery:
    """Keep the year's top-n emitters by country name current; republish each batch."""
    fact = emission_fact(lines, dimension).where(F.col("year") == F.lit(year))
    state = fact.groupBy("country_name").agg(partial_sum("co2").alias("co2_sum"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        totals = batch.select("country_name", F.coalesce("co2_sum", F.lit(0.0)).alias("co2"))
        top = top_n_with_ties(totals, "co2", n)
        versions.publish(top.select("country_name", "co2", in_billions("co2").alias("co2_gt"),
                                     "rank"), table, batch_id)

    writer = (state.writeStream.outputMode("complete").foreachBatch(publish)
              .option("checkpointLocation", checkpoint))
    return _trigger(writer, available_now).start()


def start_quarantine(lines: DataFrame, dimension: DataFrame, table: str, checkpoint: str,
                     available_now: bool = True) -> StreamingQuery:
    """Tell failing lines from clean ones, in one write per batch.

    Every batch is a folder of ``table`` partitioned by status: a clean line
    stands there once, a failing line once per failed check.
    """
    flagged = quality.flag_lines(lines, dimension)

    def split(batch: DataFrame, batch_id: int) -> None:
        with unsorted_writes(batch.sparkSession):
            (quality.split_rows(batch, STATUS).write.mode("overwrite").partitionBy(STATUS)
             .parquet(f"{table.rstrip('/')}/batch={batch_id}"))

    writer = (flagged.writeStream.foreachBatch(split)
              .option("checkpointLocation", checkpoint))
    return _trigger(writer, available_now).start()


def read_batches(spark: SparkSession, table: str, schema: T.StructType, status: str) -> DataFrame:
    """The lines of one status from all batches; empty before the first batch."""
    if not versions.exists(spark, table):
        return spark.createDataFrame([], schema)
    stored = T.StructType([*schema.fields, T.StructField(STATUS, T.StringType())])
    lines = spark.read.schema(stored).parquet(table).where(F.col(STATUS) == F.lit(status))
    return lines.select(*schema.names)
