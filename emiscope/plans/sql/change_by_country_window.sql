, t AS (SELECT country_code, type, year, coalesce(sum(co2_ok), 0) AS co2 FROM fact
        GROUP BY country_code, type, year)
SELECT cur.country_code, cur.type, cur.year, cur.co2, cur.co2 - prev.co2 AS dif
FROM t AS cur LEFT JOIN t AS prev
  ON prev.country_code = cur.country_code AND prev.type = cur.type AND prev.year = cur.year - 1
