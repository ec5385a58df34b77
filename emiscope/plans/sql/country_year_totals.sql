, t AS (SELECT country_code, year, coalesce(sum(co2_ok), 0) AS co2, count(*) AS n_rows
        FROM fact GROUP BY country_code, year)
SELECT country_code, year, co2, n_rows, CASE WHEN co2 > 0 THEN ln(co2) END AS log_co2 FROM t
