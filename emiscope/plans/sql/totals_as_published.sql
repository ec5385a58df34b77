, published AS (
  SELECT e.*, CAST(e.modified_date AT TIME ZONE 'UTC' AS DATE) AS published_on
  FROM labelled AS e JOIN dim ON dim.country_code = e.iso3_country WHERE e.gas = 'co2')
, days AS (SELECT DISTINCT iso3_country, line_year, published_on FROM published)
, known AS (
  -- every version published by the end of the day, the newest of each line first
  SELECT d.iso3_country, d.line_year, d.published_on, p.emissions_quantity AS q, row_number() OVER (
           PARTITION BY d.published_on, d.iso3_country, d.line_year, p.source_id, p.original_inventory_sector, p.start_time
           ORDER BY p.modified_date DESC, p.end_time DESC NULLS LAST, p.emissions_quantity DESC NULLS LAST) AS rn
  FROM days AS d JOIN published AS p
    ON p.iso3_country = d.iso3_country AND p.line_year = d.line_year AND p.published_on <= d.published_on)
, totals AS (
  SELECT iso3_country AS country_code, line_year AS year, published_on,
         coalesce(sum(CASE WHEN isnan(q) THEN NULL ELSE q END), 0) AS co2
  FROM known WHERE rn = 1 GROUP BY iso3_country, line_year, published_on)
SELECT country_code, year, published_on, co2,
       lag(co2) OVER (PARTITION BY country_code, year ORDER BY published_on) AS previous_co2
FROM totals
