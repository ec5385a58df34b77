, t AS (SELECT country_code, year, coalesce(sum(co2_ok), 0) AS co2 FROM fact
        GROUP BY country_code, year)
, g AS (SELECT country_code, CAST(substr(col, 2) AS INTEGER) AS year, CAST(gdp AS DOUBLE) AS gdp
        FROM gdp_by_year UNPIVOT INCLUDE NULLS (gdp FOR col IN (COLUMNS('^x[0-9]{4}$'))))
, j AS (
  SELECT t.country_code, t.year, g.gdp, g.gdp / nullif(gp.gdp, 0) - 1 AS gdp_growth, t.co2,
         t.co2 - tp.co2 AS co2_change, t.co2 / nullif(tp.co2, 0) - 1 AS co2_growth
  FROM t
  LEFT JOIN t AS tp ON tp.country_code = t.country_code AND tp.year = t.year - 1
  LEFT JOIN g ON g.country_code = t.country_code AND g.year = t.year
  LEFT JOIN g AS gp ON gp.country_code = t.country_code AND gp.year = t.year - 1)
SELECT country_code, year, gdp, gdp_growth, co2, co2_change, co2_growth,
       gdp_growth > 0 AND co2_growth < 0 AS decoupled
FROM j
