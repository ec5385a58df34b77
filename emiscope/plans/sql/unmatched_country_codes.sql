SELECT e.iso3_country, count(*) AS n_rows,
       coalesce(sum(CASE WHEN isnan(e.emissions_quantity) THEN NULL ELSE e.emissions_quantity END), 0) AS co2
FROM emission_records AS e
WHERE ends_with(e.source_file, '_country_emissions.csv') AND e.gas = 'co2'
  AND (e.iso3_country IS NULL OR e.iso3_country NOT IN (SELECT country_code FROM dim))
GROUP BY e.iso3_country
