, t AS (SELECT type, country_code, gdp, coalesce(sum(co2_ok), 0) AS co2 FROM fact WHERE year = 2022
        GROUP BY type, country_code, gdp)
, points AS (
  SELECT type, CASE WHEN counted THEN ln(gdp) END AS x, CASE WHEN counted THEN ln(co2) END AS y
  FROM (SELECT *, coalesce(co2 > 0 AND gdp > 0 AND isfinite(co2) AND isfinite(gdp), false) AS counted FROM t))
, means AS (SELECT type, avg(x) AS mx, avg(y) AS my FROM points GROUP BY type)
, sums AS (
  SELECT p.type, count(x) AS n, any_value(mx) AS mx, any_value(my) AS my, sum((x - mx) * (x - mx)) AS sxx,
         sum((x - mx) * (y - my)) AS sxy, sum((y - my) * (y - my)) AS syy,
         min(x) < max(x) AS sloped, min(y) < max(y) AS varied
  FROM points AS p JOIN means AS m ON m.type = p.type GROUP BY p.type)
SELECT type, n, CASE WHEN sloped THEN sxy / sxx END AS slope,
       CASE WHEN sloped THEN my - mx * sxy / sxx END AS intercept,
       CASE WHEN sloped AND varied THEN sxy * sxy / (sxx * syy) END AS r2
FROM sums
