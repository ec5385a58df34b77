, stepped AS (
  SELECT CASE WHEN NOT coalesce(ends_with(e.source_file, '_country_emissions.csv'), false)
              THEN 'file_pattern'
              WHEN e.gas IS NULL OR e.gas <> 'co2' THEN 'other_gas'
              WHEN e.iso3_country IS NULL OR e.iso3_country NOT IN (SELECT country_code FROM dim)
              THEN 'no_country'
              ELSE 'kept' END AS step,
         CASE WHEN isnan(e.emissions_quantity) THEN NULL ELSE e.emissions_quantity END AS q
  FROM emission_records AS e)
, steps AS (SELECT * FROM (VALUES ('file_pattern'), ('other_gas'), ('no_country'), ('kept')) AS v(step))
SELECT s.step, count(x.step) AS n_rows, coalesce(sum(x.q), 0) AS quantity
FROM steps AS s LEFT JOIN stepped AS x ON x.step = s.step
GROUP BY s.step
