-- Shared prefix of the reference queries: the country dimension and the fact
-- table, written for DuckDB over views named after the input tables.
-- co2_ok is co2 with NaN turned into NULL, so sum(co2_ok) skips both.
WITH dim AS (
  SELECT g.country_code, g.country_name, g.x2022 AS gdp, c.region, c.income_group
  FROM gdp_by_year AS g
  JOIN country_income AS c ON c.country_code = g.country_code
  WHERE c.country_code IS NOT NULL AND c.country_code <> ''
    AND c.region IS NOT NULL AND c.region <> ''
    AND c.income_group IS NOT NULL AND c.income_group <> ''
),
raw_lines AS (
  SELECT e.*,
         CAST(year(e.start_time AT TIME ZONE 'UTC') AS INTEGER) AS line_year,
         replace(replace(e.original_inventory_sector, '-transportation', ''),
                 '-transport', '') AS stripped
  FROM emission_records AS e
  WHERE ends_with(e.source_file, '_country_emissions.csv')
),
labelled AS (
  SELECT l.*, upper(substr(l.stripped, 1, 1)) || lower(substr(l.stripped, 2)) AS label2
  FROM raw_lines AS l
),
fact_lines AS (
  SELECT l.iso3_country AS country_code, l.line_year AS year, l.label2 AS type2,
         l.emissions_quantity AS co2, d.country_name, d.gdp, d.region, d.income_group,
         CASE WHEN l.label2 IN ('Domestic-aviation', 'International-aviation') THEN 'Aviation'
              WHEN l.label2 IN ('Domestic-shipping', 'International-shipping') THEN 'Shipping'
              ELSE l.label2 END AS type,
         CASE WHEN isnan(l.emissions_quantity) THEN NULL ELSE l.emissions_quantity END AS co2_ok,
         l.created_date
  FROM labelled AS l
  JOIN dim AS d ON d.country_code = l.iso3_country
  WHERE l.gas = 'co2'
),
fact AS (SELECT * FROM fact_lines)
