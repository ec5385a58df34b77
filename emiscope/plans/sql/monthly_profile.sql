, monthly AS (
  SELECT l.iso3_country AS country_code,
         CASE WHEN l.label2 IN ('Domestic-aviation', 'International-aviation') THEN 'Aviation'
              WHEN l.label2 IN ('Domestic-shipping', 'International-shipping') THEN 'Shipping'
              ELSE l.label2 END AS type,
         CAST(month(l.start_time AT TIME ZONE 'UTC') AS INTEGER) AS month,
         l.line_year AS year,
         CASE WHEN isnan(l.emissions_quantity) THEN NULL ELSE l.emissions_quantity END AS co2_ok
  FROM labelled AS l
  JOIN dim AS d ON d.country_code = l.iso3_country
  WHERE l.gas = 'co2' AND lower(trim(l.temporal_granularity)) = 'month'
),
t AS (SELECT country_code, type, month, count(DISTINCT year) AS n_years,
             coalesce(sum(co2_ok), 0) AS co2
      FROM monthly GROUP BY country_code, type, month)
SELECT country_code, type, month, n_years, co2,
       co2 / nullif(sum(co2) OVER (PARTITION BY country_code, type), 0) AS share
FROM t
