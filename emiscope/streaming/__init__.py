"""Structured Streaming jobs: incremental fact load, live totals, quarantine."""

from emiscope.streaming.pipelines import (read_batches, read_emission_stream,
                                          start_country_year_totals, start_fact_refresh,
                                          start_quarantine, start_top_emitters,
                                          start_yearly_by_type)
from emiscope.sources.versions import read_latest

__all__ = ["read_batches", "read_emission_stream", "read_latest", "start_country_year_totals",
           "start_fact_refresh", "start_quarantine", "start_top_emitters",
           "start_yearly_by_type"]
