, s AS (SELECT original_inventory_sector, count(*) AS n_rows FROM emission_records
        GROUP BY original_inventory_sector)
, l AS (SELECT *, replace(replace(original_inventory_sector, '-transportation', ''), '-transport', '') AS x
        FROM s)
, m AS (SELECT *, upper(substr(x, 1, 1)) || lower(substr(x, 2)) AS type2 FROM l)
SELECT original_inventory_sector, type2,
       CASE WHEN type2 IN ('Domestic-aviation', 'International-aviation') THEN 'Aviation'
            WHEN type2 IN ('Domestic-shipping', 'International-shipping') THEN 'Shipping'
            ELSE type2 END AS type,
       n_rows
FROM m
