, t AS (SELECT type, country_code, coalesce(sum(co2_ok), 0) AS co2 FROM fact WHERE year = 2022
        GROUP BY type, country_code)
, r AS (SELECT type, country_code, co2, rank() OVER (PARTITION BY type ORDER BY co2 DESC) AS rnk
        FROM t WHERE NOT isnan(co2))
SELECT r.type, r.country_code, d.country_name, r.co2, CAST(r.rnk AS INTEGER) AS rank
FROM r JOIN dim AS d ON d.country_code = r.country_code WHERE r.rnk <= 10
