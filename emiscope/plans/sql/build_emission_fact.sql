SELECT country_code, year, type2, co2, country_name, gdp, region, income_group, type FROM fact
