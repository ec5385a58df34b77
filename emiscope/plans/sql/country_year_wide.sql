, t AS (SELECT country_code, year, coalesce(sum(co2_ok), 0) AS co2 FROM fact GROUP BY country_code, year)
SELECT country_code,
       max(CASE WHEN year = 2015 THEN co2 END) AS y2015, max(CASE WHEN year = 2016 THEN co2 END) AS y2016,
       max(CASE WHEN year = 2017 THEN co2 END) AS y2017, max(CASE WHEN year = 2018 THEN co2 END) AS y2018,
       max(CASE WHEN year = 2019 THEN co2 END) AS y2019, max(CASE WHEN year = 2020 THEN co2 END) AS y2020,
       max(CASE WHEN year = 2021 THEN co2 END) AS y2021, max(CASE WHEN year = 2022 THEN co2 END) AS y2022,
       max(CASE WHEN year = 2023 THEN co2 END) AS y2023
FROM t GROUP BY country_code
