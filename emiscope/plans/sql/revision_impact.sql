, ranked AS (
  SELECT l.*, row_number() OVER (
           PARTITION BY l.source_id, l.iso3_country, l.original_inventory_sector, l.gas, l.start_time
           ORDER BY l.modified_date DESC, l.iso3_country DESC NULLS LAST, l.start_time DESC NULLS LAST, l.end_time DESC NULLS LAST, l.original_inventory_sector DESC NULLS LAST, l.gas DESC NULLS LAST, l.emissions_quantity DESC NULLS LAST, l.emissions_quantity_units DESC NULLS LAST, l.temporal_granularity DESC NULLS LAST, l.source_id DESC NULLS LAST, l.created_date DESC NULLS LAST, l.source_file DESC NULLS LAST) AS rn
  FROM labelled AS l)
, newest AS (
  SELECT r.source_id, r.iso3_country, r.original_inventory_sector, r.gas, r.start_time, r.line_year,
         CASE WHEN isnan(r.emissions_quantity) THEN NULL ELSE r.emissions_quantity END AS cur_ok
  FROM ranked AS r JOIN dim AS d ON d.country_code = r.iso3_country
  WHERE r.rn = 1 AND r.gas = 'co2')
, every AS (
  SELECT l.source_id, l.iso3_country, l.original_inventory_sector, l.gas, l.start_time,
         sum(CASE WHEN isnan(l.emissions_quantity) THEN NULL ELSE l.emissions_quantity END) AS all_ok,
         count(*) AS n
  FROM labelled AS l JOIN dim AS d ON d.country_code = l.iso3_country
  WHERE l.gas = 'co2'
  GROUP BY l.source_id, l.iso3_country, l.original_inventory_sector, l.gas, l.start_time)
, per_line AS (
  SELECT p.iso3_country AS country_code, p.line_year AS year, p.cur_ok, e.all_ok, e.n,
         coalesce(e.all_ok, 0) - coalesce(p.cur_ok, 0) AS line_excess
  FROM newest AS p JOIN every AS e
    ON e.source_id IS NOT DISTINCT FROM p.source_id AND e.iso3_country = p.iso3_country
   AND e.original_inventory_sector IS NOT DISTINCT FROM p.original_inventory_sector
   AND e.gas = p.gas AND e.start_time IS NOT DISTINCT FROM p.start_time)
SELECT country_code, year, coalesce(sum(all_ok), 0) AS co2_all_lines, sum(n) AS n_lines,
       coalesce(sum(cur_ok), 0) AS co2_current, count(*) AS n_current,
       coalesce(sum(line_excess), 0) AS excess,
       coalesce(sum(line_excess), 0) / nullif(coalesce(sum(all_ok), 0), 0) AS excess_share
FROM per_line GROUP BY country_code, year
