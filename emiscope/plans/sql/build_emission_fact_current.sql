, ranked AS (
  SELECT l.*, row_number() OVER (
           PARTITION BY l.source_id, l.iso3_country, l.original_inventory_sector, l.gas, l.start_time
           ORDER BY l.modified_date DESC, l.iso3_country DESC NULLS LAST, l.start_time DESC NULLS LAST, l.end_time DESC NULLS LAST, l.original_inventory_sector DESC NULLS LAST, l.gas DESC NULLS LAST, l.emissions_quantity DESC NULLS LAST, l.emissions_quantity_units DESC NULLS LAST, l.temporal_granularity DESC NULLS LAST, l.source_id DESC NULLS LAST, l.created_date DESC NULLS LAST, l.source_file DESC NULLS LAST) AS rn
  FROM labelled AS l)
SELECT r.iso3_country AS country_code, r.line_year AS year, r.label2 AS type2,
       r.emissions_quantity AS co2, d.country_name, d.gdp, d.region, d.income_group,
       CASE WHEN r.label2 IN ('Domestic-aviation', 'International-aviation') THEN 'Aviation'
            WHEN r.label2 IN ('Domestic-shipping', 'International-shipping') THEN 'Shipping'
            ELSE r.label2 END AS type
FROM ranked AS r JOIN dim AS d ON d.country_code = r.iso3_country
WHERE r.rn = 1 AND r.gas = 'co2'
