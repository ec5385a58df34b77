, ranked AS (
  SELECT e.*, row_number() OVER (
           PARTITION BY e.source_id, e.iso3_country, e.original_inventory_sector, e.gas, e.start_time
           ORDER BY e.modified_date DESC, e.end_time DESC NULLS LAST, e.emissions_quantity DESC NULLS LAST,
                    e.emissions_quantity_units DESC NULLS LAST, e.temporal_granularity DESC NULLS LAST) AS rn
  FROM raw_lines AS e)
, months AS (
  SELECT iso3_country, source_id, CAST(date_trunc('month', start_time AT TIME ZONE 'UTC') AS DATE) AS month,
         sum(emissions_quantity) AS co2
  FROM ranked
  WHERE rn = 1 AND gas = 'co2' AND temporal_granularity = 'month' AND iso3_country IS NOT NULL
    AND isfinite(emissions_quantity)
  GROUP BY ALL)
, calendar AS (
  SELECT iso3_country, source_id, CAST(unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS DATE) AS month
  FROM months GROUP BY iso3_country, source_id)
, neighbours AS (
  SELECT c.iso3_country, c.source_id, c.month, m.co2,
         (SELECT max(b.month) FROM months AS b WHERE b.iso3_country = c.iso3_country AND b.source_id = c.source_id
            AND b.month <= c.month) AS before,
         (SELECT min(a.month) FROM months AS a WHERE a.iso3_country = c.iso3_country AND a.source_id = c.source_id
            AND a.month >= c.month) AS after
  FROM calendar AS c LEFT JOIN months AS m USING (iso3_country, source_id, month))
SELECT n.iso3_country, n.source_id, n.month,
       coalesce(n.co2, b.co2 + (a.co2 - b.co2) * datediff('month', n.before, n.month)
                                  / datediff('month', n.before, n.after)) AS co2,
       n.co2 IS NULL AS estimated
FROM neighbours AS n
JOIN months AS b ON b.iso3_country = n.iso3_country AND b.source_id = n.source_id AND b.month = n.before
JOIN months AS a ON a.iso3_country = n.iso3_country AND a.source_id = n.source_id AND a.month = n.after
