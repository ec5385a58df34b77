, present AS (SELECT DISTINCT country_code, type, year FROM fact)
, g AS (SELECT DISTINCT country_code, type FROM present)
, p AS (SELECT CAST(range AS INTEGER) AS y FROM range(2015, 2024))
SELECT g.country_code, g.type, p.y AS year,
       EXISTS (SELECT 1 FROM present AS q WHERE q.country_code = g.country_code AND q.type = g.type
               AND q.year = p.y - 1) AS prev_present
FROM g CROSS JOIN p
WHERE NOT EXISTS (SELECT 1 FROM present AS q WHERE q.country_code = g.country_code AND q.type = g.type
                  AND q.year = p.y)
