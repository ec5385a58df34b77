, t AS (SELECT country_code, type, year, coalesce(sum(co2_ok), 0) AS total FROM fact
        GROUP BY country_code, type, year)
, g AS (SELECT DISTINCT country_code, type FROM t)
, p AS (SELECT CAST(range AS INTEGER) AS y FROM range(2016, 2024))
SELECT g.country_code, g.type, 'dif' || right(CAST(p.y AS VARCHAR), 2) AS period,
       cur.total - prev.total AS dif
FROM g CROSS JOIN p
LEFT JOIN t AS cur ON cur.country_code = g.country_code AND cur.type = g.type AND cur.year = p.y
LEFT JOIN t AS prev ON prev.country_code = g.country_code AND prev.type = g.type AND prev.year = p.y - 1
