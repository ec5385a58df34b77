, t AS (SELECT country_code, year, coalesce(sum(co2_ok), 0) AS co2 FROM fact GROUP BY country_code, year)
, people AS (
  SELECT country_code, CAST(substr(col, 2) AS INTEGER) AS year, CAST(v AS DOUBLE) AS v
  FROM (UNPIVOT population_by_year ON COLUMNS('x[0-9]{4}') INTO NAME col VALUE v))
, wealth AS (
  SELECT country_code, CAST(substr(col, 2) AS INTEGER) AS year, v
  FROM (UNPIVOT gdp_by_year ON COLUMNS('x[0-9]{4}') INTO NAME col VALUE v))
, both_years AS (
  SELECT t.country_code, t.year, t.co2 AS c, t0.co2 AS c0, g.v AS g, g0.v AS g0, p.v AS p, p0.v AS p0
  FROM t JOIN t AS t0 ON t0.country_code = t.country_code AND t0.year = t.year - 1
  LEFT JOIN wealth AS g ON g.country_code = t.country_code AND g.year = t.year
  LEFT JOIN wealth AS g0 ON g0.country_code = t.country_code AND g0.year = t.year - 1
  LEFT JOIN people AS p ON p.country_code = t.country_code AND p.year = t.year
  LEFT JOIN people AS p0 ON p0.country_code = t.country_code AND p0.year = t.year - 1)
, weighted AS (
  SELECT *, CASE WHEN NOT (least(c, c0, g, g0, p, p0) > 0 AND greatest(c, c0, g, g0, p, p0) < 'infinity')
                   OR c IS NULL OR c0 IS NULL OR g IS NULL OR g0 IS NULL OR p IS NULL OR p0 IS NULL THEN NULL
                 WHEN c = c0 THEN c ELSE (c - c0) / (ln(c) - ln(c0)) END AS w
  FROM both_years)
SELECT country_code, year, c AS co2, c0 AS previous_co2,
       CASE WHEN w IS NOT NULL THEN w * ln(p / p0) END AS population_effect,
       CASE WHEN w IS NOT NULL THEN w * ln((g / p) / (g0 / p0)) END AS income_effect,
       CASE WHEN w IS NOT NULL THEN w * ln((c / g) / (c0 / g0)) END AS intensity_effect
FROM weighted
