"""Declared schemas of the delivered inputs."""

from pyspark.sql import types as T

EMISSION_COLUMNS = (
    ("iso3_country", T.StringType()),
    ("start_time", T.TimestampType()),
    ("end_time", T.TimestampType()),
    ("original_inventory_sector", T.StringType()),
    ("gas", T.StringType()),
    ("emissions_quantity", T.DoubleType()),
    ("emissions_quantity_units", T.StringType()),
    ("temporal_granularity", T.StringType()),
    ("source_id", T.LongType()),
    ("created_date", T.TimestampType()),
    ("modified_date", T.TimestampType()),
    ("source_file", T.StringType()),
)

EMISSION_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in EMISSION_COLUMNS])
EMISSION_FIELDS = tuple(n for n, _ in EMISSION_COLUMNS)

COUNTRY_INCOME_FIELDS = ("country_code", "region", "income_group", "special_notes", "table_name")
COUNTRY_INCOME_SCHEMA = T.StructType([T.StructField(n, T.StringType(), True)
                                      for n in COUNTRY_INCOME_FIELDS])

BOUNDARY_FIELDS = ("iso3", "geo_point_2d", "status", "color_code", "name", "continent",
                   "region", "iso_3166_1_alpha_2_codes", "french_short", "geometry")

# File names of a valid emission delivery end with this suffix.
DELIVERY_SUFFIX = "_country_emissions.csv"

# Quarantined lines: the delivered columns plus the failed check.
QUARANTINE_SCHEMA = T.StructType(list(EMISSION_SCHEMA.fields)
                                 + [T.StructField("reason", T.StringType(), True)])
