SELECT year, CAST(created_date AT TIME ZONE 'UTC' AS DATE) AS arrival_date,
       coalesce(sum(co2_ok), 0) AS co2, count(*) AS n_rows
FROM fact GROUP BY year, CAST(created_date AT TIME ZONE 'UTC' AS DATE)
