"""Readers for the delivered inputs: Parquet tables, CSV deliveries, GeoJSON."""
from emiscope.sources.schemas import (BOUNDARY_FIELDS, COUNTRY_INCOME_FIELDS, DELIVERY_SUFFIX,
                                      EMISSION_FIELDS, EMISSION_SCHEMA, QUARANTINE_SCHEMA)
from emiscope.sources.tables import Tables, read_table, table_path, write_table

__all__ = [
    "BOUNDARY_FIELDS", "COUNTRY_INCOME_FIELDS", "DELIVERY_SUFFIX", "EMISSION_FIELDS",
    "EMISSION_SCHEMA", "QUARANTINE_SCHEMA", "Tables",
    
    "read_table", "table_path", "write_table",
]
