, t AS (SELECT region, type, year, coalesce(sum(co2_ok), 0) AS total FROM fact
        GROUP BY region, type, year)
, g AS (SELECT DISTINCT region, type FROM t)
, p AS (SELECT CAST(range AS INTEGER) AS y FROM range(2016, 2024))
SELECT g.region, g.type, 'dif' || right(CAST(p.y AS VARCHAR), 2) AS period,
       cur.total - prev.total AS dif, (cur.total - prev.total) / 1e9 AS dif_gt
FROM g CROSS JOIN p
LEFT JOIN t AS cur ON cur.region = g.region AND cur.type = g.type AND cur.year = p.y
LEFT JOIN t AS prev ON prev.region = g.region AND prev.type = g.type AND prev.year = p.y - 1
