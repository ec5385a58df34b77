, t AS (SELECT country_code, year, coalesce(sum(co2_ok), 0) AS total FROM fact GROUP BY country_code, year)
, g AS (SELECT DISTINCT country_code FROM t)
, p AS (SELECT * FROM (VALUES (2021), (2022)) AS v(y))
SELECT g.country_code, d.region, d.income_group, 'dif' || right(CAST(p.y AS VARCHAR), 2) AS period,
       cur.total - prev.total AS dif, (cur.total - prev.total) / 1e9 AS dif_gt
FROM g CROSS JOIN p
JOIN dim AS d ON d.country_code = g.country_code
LEFT JOIN t AS cur ON cur.country_code = g.country_code AND cur.year = p.y
LEFT JOIN t AS prev ON prev.country_code = g.country_code AND prev.year = p.y - 1
