SELECT 'country_income' AS source, country_code AS code, count(*) AS n FROM country_income
GROUP BY country_code HAVING count(*) > 1
UNION ALL
SELECT 'gdp_by_year', country_code, count(*) FROM gdp_by_year GROUP BY country_code HAVING count(*) > 1
UNION ALL
SELECT 'dimension', country_code, count(*) FROM dim GROUP BY country_code HAVING count(*) > 1
