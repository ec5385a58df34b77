"""emiscope: transport-emission analytics on Spark DataFrames.

The library turns raw per-country emission estimate lines into an enriched CO2
fact table and derives every figure table from it: totals, rankings with ties,
box-plot statistics, year-over-year changes and map-ready bins. Every step is a
DataFrame transformation built from Spark's own operators, so Catalyst prunes
columns, pushes filters into the scans and plans the shuffles.

Sub-packages:

* ``functions`` - Column -> Column helpers (null-safe sums, logs, labels, bins).
* ``operators`` - generic DataFrame -> DataFrame operators (joins, ranking,
  reshaping, distributed exact quantiles).
* ``sources`` - readers for the delivered CSV, GeoJSON and Parquet inputs.
* ``plans`` - the emission domain: country dimension, fact table, analyses,
  data-quality reports and revision handling.
* ``streaming`` - Structured Streaming versions of the fact load and totals.
* ``jobs`` - one entry point per named job, taking a session and a folder.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming", "jobs"]
