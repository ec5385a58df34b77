, checked AS (
  SELECT e.*,
         [CASE WHEN NOT coalesce(ends_with(e.source_file, '_country_emissions.csv'), false)
               THEN 'bad_file_name' END,
          CASE WHEN e.iso3_country IS NULL
                    OR e.iso3_country NOT IN (SELECT country_code FROM dim) THEN 'unknown_country' END,
          CASE WHEN e.original_inventory_sector IS NULL OR e.original_inventory_sector NOT IN
                    ('road-transportation', 'domestic-aviation', 'international-aviation',
                     'domestic-shipping', 'international-shipping', 'railways', 'other-transport')
               THEN 'unknown_sector' END,
          CASE WHEN e.gas IS NULL OR e.gas NOT IN ('co2', 'ch4', 'n2o', 'co2e_100yr', 'co2e_20yr')
               THEN 'unknown_gas' END,
          CASE WHEN e.emissions_quantity IS NOT NULL
                    AND (isnan(e.emissions_quantity) OR isinf(e.emissions_quantity)
                         OR e.emissions_quantity < 0) THEN 'bad_quantity' END] AS reasons
  FROM emission_records AS e)
, exploded AS (
  SELECT iso3_country, start_time, end_time, original_inventory_sector, gas, emissions_quantity,
         emissions_quantity_units, temporal_granularity, source_id, created_date, modified_date,
         source_file, unnest(reasons) AS reason
  FROM checked)
SELECT * FROM exploded WHERE reason IS NOT NULL
