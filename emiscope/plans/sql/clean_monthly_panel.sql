, typical AS (
  SELECT source_id, gas, temporal_granularity, quantile_disc(emissions_quantity, 0.5) AS typical
  FROM raw_lines WHERE emissions_quantity > 0 AND isfinite(emissions_quantity)
  GROUP BY source_id, gas, temporal_granularity)
, trusted AS (
  SELECT l.*, row_number() OVER (
           PARTITION BY l.source_id, l.iso3_country, l.original_inventory_sector, l.gas, l.start_time
           ORDER BY l.modified_date DESC, l.end_time DESC NULLS LAST, l.emissions_quantity DESC NULLS LAST,
                    l.emissions_quantity_units DESC NULLS LAST, l.temporal_granularity DESC NULLS LAST) AS rn
  FROM labelled AS l JOIN dim ON dim.country_code = l.iso3_country
  LEFT JOIN typical AS t ON t.source_id = l.source_id AND t.gas = l.gas AND t.temporal_granularity = l.temporal_granularity
  WHERE l.gas = 'co2'
    AND l.original_inventory_sector IN ('road-transportation', 'domestic-aviation', 'international-aviation',
                                        'domestic-shipping', 'international-shipping', 'railways', 'other-transport')
    AND (l.emissions_quantity IS NULL
         OR (isfinite(l.emissions_quantity) AND l.emissions_quantity >= 0
             AND (t.typical IS NULL OR l.emissions_quantity <= 1000 * t.typical))))
, newest AS (
  SELECT *, CAST(date_trunc('month', start_time AT TIME ZONE 'UTC') AS DATE) AS month,
         iso3_country || '/' || source_id || '/' || original_inventory_sector AS series
  FROM trusted WHERE rn = 1 AND emissions_quantity IS NOT NULL)
, months AS (SELECT series, month, sum(emissions_quantity) AS co2 FROM newest WHERE temporal_granularity = 'month' GROUP BY ALL)
, calendar AS (
  SELECT series, CAST(unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS DATE) AS month FROM months GROUP BY series)
, beside AS (
  SELECT c.series, c.month, m.co2,
         last_value(m.co2 IGNORE NULLS) OVER past AS co2_before, last_value(m.month IGNORE NULLS) OVER past AS month_before,
         first_value(m.co2 IGNORE NULLS) OVER future AS co2_after, first_value(m.month IGNORE NULLS) OVER future AS month_after
  FROM calendar AS c LEFT JOIN months AS m USING (series, month)
  WINDOW past AS (PARTITION BY c.series ORDER BY c.month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
         future AS (PARTITION BY c.series ORDER BY c.month ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING))
, monthly AS (
  SELECT series, month, co2 IS NULL AS estimated,
         coalesce(co2, co2_before + (co2_after - co2_before) * datediff('month', month_before, month)
                                      / datediff('month', month_before, month_after)) AS co2
  FROM beside)
, yearly AS (
  SELECT series, line_year, sum(emissions_quantity) / 12 AS co2 FROM newest AS n
  WHERE temporal_granularity = 'year'
    AND NOT EXISTS (SELECT 1 FROM monthly AS m WHERE m.series = n.series AND year(m.month) = n.line_year)
  GROUP BY series, line_year)
, every AS (
  SELECT series, month, co2, estimated FROM monthly
  UNION ALL
  SELECT series, make_date(line_year, m, 1), co2, false FROM yearly, range(1, 13) AS twelve(m))
, kinds AS (
  SELECT DISTINCT n.series, n.iso3_country,
         CASE WHEN n.label2 LIKE '%-aviation' THEN 'Aviation' WHEN n.label2 LIKE '%-shipping' THEN 'Shipping' ELSE n.label2 END AS type
  FROM newest AS n)
SELECT k.iso3_country AS country_code, k.type, e.month, sum(e.co2) AS co2,
       sum(CASE WHEN e.estimated THEN e.co2 ELSE 0 END) AS co2_estimated, count(*) AS n_series
FROM every AS e JOIN kinds AS k ON k.series = e.series
GROUP BY k.iso3_country, k.type, e.month
