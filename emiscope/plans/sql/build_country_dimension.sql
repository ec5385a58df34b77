SELECT country_code, country_name, gdp, region, income_group FROM dim
