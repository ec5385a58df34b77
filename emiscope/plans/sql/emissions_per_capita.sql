, t AS (SELECT country_code, year, coalesce(sum(co2_ok), 0) AS co2 FROM fact GROUP BY country_code, year)
, people AS (
  SELECT country_code, CAST(substr(col, 2) AS INTEGER) AS year, population
  FROM (UNPIVOT population_by_year ON COLUMNS('x[0-9]{4}') INTO NAME col VALUE population))
, per_person AS (
  SELECT t.country_code, t.year, t.co2, p.population,
         CASE WHEN p.population > 0 THEN t.co2 / p.population END AS co2_per_person
  FROM t LEFT JOIN people AS p ON p.country_code = t.country_code AND p.year = t.year)
SELECT a.country_code, a.year, a.co2, a.population, a.co2_per_person,
       CASE WHEN a.co2_per_person IS NOT NULL THEN
         (SELECT 1 + count(*) FROM per_person AS b WHERE b.year = a.year AND b.co2_per_person > a.co2_per_person)
       END AS rank
FROM per_person AS a
