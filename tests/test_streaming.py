"""Streaming jobs end with the same tables as the batch jobs, across restarts.

Lines, codes and numbers are made up for the test.
"""

import datetime as dt
import glob
import os
import random

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.readwriter import DataFrameWriter

from emiscope import jobs
from emiscope import streaming as S
from emiscope.plans import analyses as A
from emiscope.plans import quality as Q
from emiscope.plans.dimension import country_dimension
from emiscope.plans.fact import emission_fact
from emiscope.plans.revisions import latest_revisions, merge_latest
from emiscope.sources.schemas import EMISSION_SCHEMA, QUARANTINE_SCHEMA
from emiscope.sources import versions
from helpers import same_rows

UTC = dt.timezone.utc
CODES = ["QAA", "QBB", "QCC", "QZZ", None]
SECTORS = ["road-transportation", "railways", "domestic-aviation", "ROAD-TRANSPORTATION",
           "cable-transport"]
GASES = ["co2", "co2", "co2", "ch4", "CO2"]


def make_lines(n=400, seed=1):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        year = rng.randint(2015, 2023)
        start = dt.datetime(year, rng.randint(1, 12), 1, tzinfo=UTC)
        # lines for old years are published late
        created = dt.datetime(2024, 2, 5, tzinfo=UTC) + dt.timedelta(days=rng.randint(0, 400))
        q = rng.choice([None, 0.0, float("nan"), -3.0, rng.random() * 1000, rng.random() * 1000])
        name = rng.choice(["a/x_country_emissions.csv", "a/x_country_emissions.csv.bak"])
        rows.append((rng.choice(CODES), start, start + dt.timedelta(days=27), rng.choice(SECTORS),
                     rng.choice(GASES), q, "tonnes", "month", rng.randint(1, 30), created,
                     created, name))
    return rows


@pytest.fixture(scope="module")
def inputs(spark):
    lines = spark.createDataFrame(make_lines(), EMISSION_SCHEMA)
    income = spark.createDataFrame(
        [("QAA", "North", "High income"), ("QBB", "South", "Low income"), ("QCC", "", "Low income")],
        "country_code string, region string, income_group string")
    gdp = spark.createDataFrame([("QAA", "Alpha", 1.0), ("QBB", "Beta", None), ("QCC", "Gamma", 2.0)],
                                "country_code string, country_name string, x2022 double")
    return lines, country_dimension(income, gdp)


def drip(spark, lines, root, start, batches=4, restart_after=2):
    """Write arrival batches one at a time (by created_date) and run the query."""
    landing = f"{root}/landing"
    days = sorted(r.created_date for r in lines.select("created_date").distinct().collect())
    cuts = [days[len(days) * i // batches] for i in range(1, batches)] + [None]
    lo = None
    query = None
    for i, hi in enumerate(cuts):
        part = lines
        if lo is not None:
            part = part.where(lines.created_date >= lo)
        if hi is not None:
            part = part.where(lines.created_date < hi)
        part.write.mode("append").parquet(landing)
        lo = hi
        if query is None:
            query = start(S.read_emission_stream(spark, landing))
        query.processAllAvailable()
        if i + 1 == restart_after:
            query.stop()
            query = start(S.read_emission_stream(spark, landing))
    query.processAllAvailable()
    query.stop()


def test_fact_refresh_equals_batch_fact(spark, inputs, scratch):
    lines, dim = inputs
    drip(spark, lines, scratch, lambda s: S.start_fact_refresh(
        s, dim, f"{scratch}/fact", f"{scratch}/ck", available_now=False))
    got = spark.read.parquet(f"{scratch}/fact").select(*emission_fact(lines, dim).columns)
    ok, why = same_rows(got.collect(), emission_fact(lines, dim).collect())
    assert ok, why
    assert any(name.startswith("year=") for name in os.listdir(f"{scratch}/fact"))


def test_yearly_totals_equal_batch(spark, inputs, scratch):
    lines, dim = inputs
    drip(spark, lines, scratch, lambda s: S.start_yearly_by_type(
        s, dim, f"{scratch}/t", f"{scratch}/ck", available_now=False))
    got = versions.read_latest(spark, f"{scratch}/t")
    ok, why = same_rows(got.collect(), A.yearly_by_type(emission_fact(lines, dim)).collect())
    assert ok, why


def test_country_year_upserts_equal_batch(spark, inputs, scratch):
    lines, dim = inputs
    drip(spark, lines, scratch, lambda s: S.start_country_year_totals(
        s, dim, f"{scratch}/t", f"{scratch}/ck", available_now=False))
    got = versions.read_latest(spark, f"{scratch}/t").select(
        "country_code", "year", "co2", "n_rows", "log_co2")
    ok, why = same_rows(got.collect(), A.country_year_totals(emission_fact(lines, dim)).collect())
    assert ok, why


def test_top_emitters_equal_batch(spark, inputs, scratch):
    lines, dim = inputs
    drip(spark, lines, scratch, lambda s: S.start_top_emitters(
        s, dim, f"{scratch}/t", f"{scratch}/ck", available_now=False))
    got = versions.read_latest(spark, f"{scratch}/t")
    ok, why = same_rows(got.collect(), A.top_emitters(emission_fact(lines, dim)).collect())
    assert ok, why


def test_quarantine_equals_batch_validation(spark, inputs, scratch):
    lines, dim = inputs
    drip(spark, lines, scratch, lambda s: S.start_quarantine(
        s, dim, f"{scratch}/q", f"{scratch}/ck", available_now=False))
    got = S.read_batches(spark, f"{scratch}/q", QUARANTINE_SCHEMA, Q.QUARANTINED)
    ok, why = same_rows(got.collect(), Q.validate_emission_records(lines, dim).collect())
    assert ok, why
    clean = S.read_batches(spark, f"{scratch}/q", EMISSION_SCHEMA, Q.CLEAN)
    ok, why = same_rows(clean.collect(), Q.clean_rows(Q.flag_lines(lines, dim)).collect())
    assert ok, why


def test_reading_batches_tells_a_new_table_from_an_unreachable_one(spark, scratch):
    assert S.read_batches(spark, f"{scratch}/none", EMISSION_SCHEMA, Q.CLEAN).count() == 0
    with pytest.raises(Exception, match="nosuchstore"):
        S.read_batches(spark, "nosuchstore://host/table", EMISSION_SCHEMA, Q.CLEAN)


def run_with_a_failing_batch(spark, inputs, root, monkeypatch, start):
    """Run a stream on two batches; the second fails once, after its write and before its commit."""
    lines, dim = inputs
    write, failed = DataFrameWriter.parquet, []

    def failing(self, path, *args, **kwargs):
        write(self, path, *args, **kwargs)
        if path.endswith("=1") and not failed:
            failed.append(path)
            raise RuntimeError("stopped before the batch was committed")

    def run():
        start(S.read_emission_stream(spark, f"{root}/landing"), dim, f"{root}/t", f"{root}/ck").awaitTermination()

    monkeypatch.setattr(DataFrameWriter, "parquet", failing)
    lines.where("created_date < '2024-08-01'").write.parquet(f"{root}/landing")
    run()
    lines.where("created_date >= '2024-08-01'").write.mode("append").parquet(f"{root}/landing")
    with pytest.raises(StreamingQueryException):
        run()
    run()
    assert failed


@pytest.mark.parametrize("start, whole", [
    (S.start_country_year_totals, A.country_year_totals), (S.start_yearly_by_type, A.yearly_by_type),
    (S.start_top_emitters, A.top_emitters)])
def test_totals_of_a_failed_batch_are_counted_once(spark, inputs, scratch, monkeypatch, start, whole):
    run_with_a_failing_batch(spark, inputs, scratch, monkeypatch, start)
    expected = whole(emission_fact(*inputs))
    ok, why = same_rows(versions.read_latest(spark, f"{scratch}/t").select(*expected.columns).collect(),
                        expected.collect())
    assert ok, why


def test_lines_of_a_failed_batch_are_quarantined_once(spark, inputs, scratch, monkeypatch):
    run_with_a_failing_batch(spark, inputs, scratch, monkeypatch, S.start_quarantine)
    got = S.read_batches(spark, f"{scratch}/t", QUARANTINE_SCHEMA, Q.QUARANTINED)
    ok, why = same_rows(got.collect(), Q.validate_emission_records(*inputs).collect())
    assert ok, why


def test_facts_of_a_failed_batch_are_appended_once(spark, inputs, scratch):
    lines, dim = inputs
    landing = f"{scratch}/landing"

    def run():
        S.start_fact_refresh(S.read_emission_stream(spark, landing), dim, f"{scratch}/fact",
                             f"{scratch}/ck").awaitTermination()

    lines.where("created_date < '2024-08-01'").write.parquet(landing)
    run()
    lines.where("created_date >= '2024-08-01'").repartition(2).write.parquet(f"{scratch}/next")
    whole, late = (open(p, "rb").read() for p in sorted(glob.glob(f"{scratch}/next/*.parquet")))
    # the second file is corrupted for the test until it is delivered again
    for name, data in (("whole", whole), ("late", b"half a file")):
        with open(f"{landing}/{name}.parquet", "wb") as file:
            file.write(data)
    with pytest.raises(StreamingQueryException):
        run()
    with open(f"{landing}/late.parquet", "wb") as file:
        file.write(late)
    run()
    expected = emission_fact(lines, dim)
    ok, why = same_rows(spark.read.parquet(f"{scratch}/fact").select(*expected.columns).collect(), expected.collect())
    assert ok, why


def test_merging_revisions_in_any_order_gives_one_result(spark):
    rows = make_lines(300, seed=4)
    # re-publish some lines with a later version and ties at the newest version
    later = [r[:5] + (7.0,) + r[6:10] + (r[10] + dt.timedelta(days=3), r[11]) for r in rows[:60]]
    tie = [r[:5] + (8.0,) + r[6:] for r in later[:20]]
    all_rows = rows + later + tie
    df = spark.createDataFrame(all_rows, EMISSION_SCHEMA)
    once = latest_revisions(df).collect()
    shuffled = list(all_rows)
    random.Random(9).shuffle(shuffled)
    current = None
    for i in range(0, len(shuffled), 97):
        part = spark.createDataFrame(shuffled[i:i + 97], EMISSION_SCHEMA)
        current = merge_latest(current, part)
    ok, why = same_rows(current.collect(), once)
    assert ok, why


def test_upserts_into_the_current_table_in_steps(spark, scratch):
    from emiscope.plans.revisions import upsert_current_lines
    rows = make_lines(200, seed=8)
    later = [r[:5] + (5.0,) + r[6:10] + (r[10] + dt.timedelta(days=1), r[11]) for r in rows[:50]]
    older = [r[:5] + (1.0,) + r[6:10] + (r[10] - dt.timedelta(days=1), r[11]) for r in rows[50:80]]
    table = f"{scratch}/current"
    upsert_current_lines(spark.createDataFrame(rows[:120], EMISSION_SCHEMA), table)
    upsert_current_lines(spark.createDataFrame(later + older, EMISSION_SCHEMA), table)
    final = upsert_current_lines(spark.createDataFrame(rows[120:], EMISSION_SCHEMA), table)
    once = latest_revisions(spark.createDataFrame(rows + later + older, EMISSION_SCHEMA))
    ok, why = same_rows(final.collect(), once.collect())
    assert ok, why
    assert versions.finished_versions(spark, table) == [0, 1, 2]
    assert set(versions.newest_partitions(spark, table, "line_year")) == {
        str(r[1].year) for r in rows}


def test_a_late_batch_rewrites_only_its_year(spark, scratch):
    from emiscope.plans.revisions import upsert_current_lines
    rows = make_lines(150, seed=11)
    late = [r for r in make_lines(150, seed=12) if r[1].year == 2016]
    revised = [r[:5] + (9.0,) + r[6:10] + (r[10] + dt.timedelta(days=2), r[11])
               for r in rows if r[1].year == 2016][:10]
    table = f"{scratch}/current_late"
    upsert_current_lines(spark.createDataFrame(rows, EMISSION_SCHEMA), table)
    final = upsert_current_lines(spark.createDataFrame(late + revised, EMISSION_SCHEMA), table)
    newest = versions.newest_partitions(spark, table, "line_year")
    assert {y for y, v in newest.items() if v == 1} == {"2016"}
    assert {y for y, v in newest.items() if v == 0} == {str(r[1].year) for r in rows} - {"2016"}
    once = latest_revisions(spark.createDataFrame(rows + late + revised, EMISSION_SCHEMA))
    ok, why = same_rows(final.collect(), once.collect())
    assert ok, why


def test_batch_validation_writes_both_tables_in_one_split(spark, data_root, scratch):
    from emiscope import jobs
    from emiscope.sources.schemas import EMISSION_FIELDS
    from emiscope.sources.tables import Tables
    folder = f"{data_root}/odd"
    out = f"{scratch}/validation"
    quarantined = jobs.validate_emission_records(spark, folder, output_dir=out)
    t = Tables(spark, folder)
    dim = country_dimension(t.country_income(), t.gdp_by_year())
    flagged = Q.flag_lines(t.emission_records(), dim)
    ok, why = same_rows(quarantined.collect(), Q.quarantine_rows(flagged).collect())
    assert ok, why
    lines = spark.read.parquet(f"{out}/lines")
    clean = lines.where("status = 'clean'")
    assert clean.where("reason IS NOT NULL").count() == 0
    ok, why = same_rows(clean.select(*EMISSION_FIELDS).collect(), Q.clean_rows(flagged).collect())
    assert ok, why


@pytest.fixture()
def open_writers(monkeypatch):
    """How many files each write partitioned by status may keep open; without a number Spark sorts its rows."""
    write, found = DataFrameWriter.parquet, []

    def watched(self, path, *args, **kwargs):
        if "/lines" in path or "/batch=" in path:
            found.append(self._spark.conf.get("spark.sql.maxConcurrentOutputFileWriters", "0"))
        write(self, path, *args, **kwargs)
    monkeypatch.setattr(DataFrameWriter, "parquet", watched)
    return found


def test_validated_lines_are_written_unsorted(spark, data_root, scratch, open_writers):
    jobs.validate_emission_records(spark, f"{data_root}/sf0.001", output_dir=scratch)
    assert open_writers == ["3"]
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters", "0") == "0"


def test_lines_out_of_scale_are_written_unsorted(spark, data_root, scratch, open_writers):
    jobs.scale_error_lines(spark, f"{data_root}/sf0.001", output_dir=scratch)
    assert open_writers == ["3"]


def test_quarantined_batches_are_written_unsorted(spark, inputs, scratch, open_writers):
    lines, dim = inputs
    lines.write.parquet(f"{scratch}/landing")
    S.start_quarantine(S.read_emission_stream(spark, f"{scratch}/landing"), dim, f"{scratch}/q",
                       f"{scratch}/ck").awaitTermination()
    assert open_writers == ["3"]
