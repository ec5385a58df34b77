"""Column helpers: sums, logs, bins, labels, text, categories and calendar parts."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from emiscope.functions import (bin_by_edges, clean_header_names, level_position, ln_positive,
                                safe_sum, sentence_case, short_number, strip_sector_suffixes,
                                transport_type, utc_date, utc_year, wrap_words)


def one_col(spark, values, ddl="x double"):
    return spark.createDataFrame([(v,) for v in values], ddl)


def test_safe_sum_skips_null_and_nan_and_empty_is_zero(spark):
    assert one_col(spark, [None]).agg(safe_sum("x")).first()[0] == 0.0
    assert one_col(spark, [1.0, float("nan"), None]).agg(safe_sum("x")).first()[0] == 1.0
    empty = one_col(spark, [1.0]).where("x > 5")
    assert empty.agg(safe_sum("x")).first()[0] == 0.0


def test_ln_positive_is_null_outside_the_domain(spark):
    rows = one_col(spark, [0.0, -1.0, None, 1.0, float("nan")]).select(ln_positive("x")).collect()
    assert [r[0] for r in rows] == [None, None, None, 0.0, None]


def test_bins_are_left_closed_with_infinity_in_the_last(spark):
    values = [-0.1, 0.0, 4.9, 5.0, 21.9, 22.0, float("inf"), float("nan"), None]
    rows = one_col(spark, values).select(bin_by_edges("x")).collect()
    assert [r[0] for r in rows] == [None, 1, 1, 2, 6, 7, 7, None, None]


def test_short_number_rounds_half_to_even_and_drops_trailing_zero(spark):
    rows = one_col(spark, [21.04, 0.25, None, 13.96, -0.5]).select(short_number("x")).collect()
    assert [r[0] for r in rows] == ["21", "0.2", "NA", "14", "-0.5"]


def test_sector_cleaning_order_and_case(spark):
    raw = ["road-transportation", "other-transport", "ROAD-TRANSPORTATION", " road-transportation",
           "domestic-aviation", "railways ", "cable-transport"]
    df = spark.createDataFrame([(r,) for r in raw], "s string")
    t2 = sentence_case(strip_sector_suffixes("s"))
    rows = df.select(t2.alias("t2"), transport_type(t2).alias("t")).collect()
    assert [(r.t2, r.t) for r in rows] == [
        ("Road", "Road"), ("Other", "Other"), ("Road-transportation", "Road-transportation"),
        (" road", " road"), ("Domestic-aviation", "Aviation"), ("Railways ", "Railways "),
        ("Cable", "Cable")]


def test_sentence_case_treats_a_label_as_one_sentence(spark):
    df = spark.createDataFrame([("heavy ROAD-freight",)], "s string")
    assert df.select(sentence_case("s")).first()[0] == "Heavy road-freight"


def greedy_wrap(text, width):
    lines, cur = [], ""
    for word in text.split():
        if not cur:
            cur = word
        elif len(cur) + 1 + len(word) <= width:
            cur += " " + word
        else:
            lines.append(cur)
            cur = word
    if cur:
        lines.append(cur)
    return "\n".join(lines)


@pytest.mark.parametrize("text", [
    "Coastal West & Isles", "Archipelago & Pacific Rim", "East Asia & Pacific", "A",
    "Extraordinarily long words here", "ab cd ef gh ij", "Northern Reach", "1234567890 x"])
def test_wrap_words_matches_a_greedy_wrap(spark, text):
    df = spark.createDataFrame([(text,)], "s string")
    assert df.select(wrap_words("s", 10)).first()[0] == greedy_wrap(text, 10)


def test_clean_header_names():
    raw = ["Country Code", "IncomeGroup", "2022", "country-code", "SpecialNotes", "x2022",
           "iso_3166_1_alpha_2_codes", "", "Region"]
    assert clean_header_names(raw) == [
        "country_code", "income_group", "x2022", "country_code_2", "special_notes", "x2022_2",
        "iso_3166_1_alpha_2_codes", "x", "region"]


def test_income_positions_are_exact(spark):
    df = spark.createDataFrame([("High income",), ("Low income",), ("Unknown",), ("high income",),
                                (None,)], "g string")
    rows = df.select(level_position("g")).collect()
    assert [r[0] for r in rows] == [1, 4, None, None, None]


def test_utc_year_ignores_the_session_time_zone(spark):
    instant = dt.datetime(2022, 1, 1, 0, 0, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame([(instant,)], "t timestamp")
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        row = df.select(utc_year("t"), utc_date("t"), F.year("t")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert row[0] == 2022 and row[1] == dt.date(2022, 1, 1)
    assert row[2] == 2021  # the plain function follows the session zone


def test_nan_is_not_positive_for_logs(spark):
    v = one_col(spark, [float("nan")]).select(ln_positive("x")).first()[0]
    assert v is None and not (isinstance(v, float) and math.isnan(v))


def test_scale_settings_follow_the_input_size():
    from emiscope.session import scale_settings
    big = scale_settings(100 * 2**40, 8000)
    assert big["spark.sql.shuffle.partitions"] == str(100 * 2**40 // (256 * 2**20))
    assert big["spark.sql.files.maxPartitionBytes"] == str(256 * 2**20)
    small = scale_settings(10 * 2**20, 64)
    assert small["spark.sql.shuffle.partitions"] == "128"


def test_repeated_headers_get_free_suffixes():
    from emiscope.functions.text import clean_header_names
    assert clean_header_names(["a", "a_2", "a", "a"]) == ["a", "a_2", "a_3", "a_4"]
