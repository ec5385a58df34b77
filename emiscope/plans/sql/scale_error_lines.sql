, typical AS (
  SELECT source_id, gas, temporal_granularity, quantile_disc(emissions_quantity, 0.5) AS typical
  FROM raw_lines WHERE emissions_quantity > 0 AND isfinite(emissions_quantity)
  GROUP BY source_id, gas, temporal_granularity)
SELECT e.iso3_country, e.start_time, e.end_time, e.original_inventory_sector, e.gas, e.emissions_quantity,
       e.emissions_quantity_units, e.temporal_granularity, e.source_id, e.created_date, e.modified_date,
       e.source_file, t.typical, e.emissions_quantity / t.typical AS ratio
FROM raw_lines AS e JOIN typical AS t USING (source_id, gas, temporal_granularity)
WHERE isfinite(e.emissions_quantity) AND e.emissions_quantity > 1000 * t.typical
