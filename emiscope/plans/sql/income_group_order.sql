SELECT income_group,
       CAST(CASE income_group WHEN 'High income' THEN 1 WHEN 'Upper middle income' THEN 2
            WHEN 'Lower middle income' THEN 3 WHEN 'Low income' THEN 4 END AS INTEGER) AS income_order,
       count(*) AS n_codes
FROM country_income GROUP BY income_group
