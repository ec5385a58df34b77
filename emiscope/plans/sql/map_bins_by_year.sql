, t AS (SELECT country_code, year, coalesce(sum(co2_ok), 0) AS total FROM fact GROUP BY country_code, year)
, p AS (SELECT CAST(range AS INTEGER) AS y FROM range(2015, 2024))
, c AS (
  SELECT b.iso3, b.name, p.y AS year, CASE WHEN t.total > 0 THEN ln(t.total) END AS log_co2
  FROM admin_boundaries AS b CROSS JOIN p
  LEFT JOIN t ON t.country_code = b.iso3 AND t.year = p.y
  WHERE b.status = 'Member State')
SELECT iso3, name, year, log_co2,
       CAST(CASE WHEN log_co2 >= 22 THEN 7 WHEN log_co2 >= 21 THEN 6 WHEN log_co2 >= 17 THEN 5
                 WHEN log_co2 >= 12 THEN 4 WHEN log_co2 >= 9 THEN 3 WHEN log_co2 >= 5 THEN 2
                 WHEN log_co2 >= 0 THEN 1 END AS INTEGER) AS bin
FROM c
