, t AS (SELECT year, country_name, coalesce(sum(co2_ok), 0) AS co2 FROM fact GROUP BY year, country_name)
, r AS (SELECT year, country_name, co2, rank() OVER (PARTITION BY year ORDER BY co2 DESC) AS rnk
        FROM t WHERE NOT isnan(co2))
SELECT year, country_name, co2, co2 / 1e9 AS co2_gt, CAST(rnk AS INTEGER) AS rank FROM r WHERE rnk <= 10
