SELECT country_code, type, year, coalesce(sum(co2_ok), 0) AS co2 FROM fact
GROUP BY country_code, type, year
