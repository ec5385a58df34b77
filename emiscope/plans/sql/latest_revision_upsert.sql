, ranked AS (
  SELECT e.*, row_number() OVER (
           PARTITION BY e.source_id, e.iso3_country, e.original_inventory_sector, e.gas, e.start_time
           ORDER BY e.modified_date DESC, e.iso3_country DESC NULLS LAST, e.start_time DESC NULLS LAST, e.end_time DESC NULLS LAST, e.original_inventory_sector DESC NULLS LAST, e.gas DESC NULLS LAST, e.emissions_quantity DESC NULLS LAST, e.emissions_quantity_units DESC NULLS LAST, e.temporal_granularity DESC NULLS LAST, e.source_id DESC NULLS LAST, e.created_date DESC NULLS LAST, e.source_file DESC NULLS LAST) AS rn
  FROM emission_records AS e
  WHERE ends_with(e.source_file, '_country_emissions.csv'))
SELECT iso3_country, start_time, end_time, original_inventory_sector, gas, emissions_quantity,
       emissions_quantity_units, temporal_granularity, source_id, created_date, modified_date,
       source_file
FROM ranked WHERE rn = 1
