, t AS (SELECT country_code, year, coalesce(sum(co2_ok), 0) AS total FROM fact GROUP BY country_code, year)
, c AS (SELECT cur.country_code, cur.total - prev.total AS dif
        FROM t AS cur JOIN t AS prev ON prev.country_code = cur.country_code AND prev.year = 2021
        WHERE cur.year = 2022)
, r AS (SELECT country_code, dif, rank() OVER (ORDER BY dif DESC) AS rnk FROM c WHERE NOT isnan(dif))
SELECT r.country_code, d.country_name, 'dif22' AS period, r.dif, CAST(r.rnk AS INTEGER) AS rank
FROM r JOIN dim AS d ON d.country_code = r.country_code WHERE r.rnk <= 10
