, long AS (SELECT * FROM gdp_by_year UNPIVOT INCLUDE NULLS (gdp FOR col IN (COLUMNS('^x[0-9]{4}$'))))
SELECT country_code, country_name, CAST(substr(col, 2) AS INTEGER) AS year, CAST(gdp AS DOUBLE) AS gdp
FROM long
