, rings AS (
  -- the first ring of each part is its outline, the others are holes
  SELECT f.id, f.iso3, part_no, ring_no, ring
  FROM (SELECT row_number() OVER () AS id, iso3, CASE geometry->>'$.type'
          WHEN 'Polygon' THEN [from_json(geometry->'$.coordinates', '[[["DOUBLE"]]]')]
          WHEN 'MultiPolygon' THEN from_json(geometry->'$.coordinates', '[[[["DOUBLE"]]]]') END AS parts
        FROM admin_boundaries WHERE status = 'Member State' AND iso3 IS NOT NULL) AS f,
       LATERAL (SELECT unnest(range(1, len(f.parts) + 1)) AS part_no) AS p,
       LATERAL (SELECT unnest(f.parts[part_no]) AS ring, unnest(range(1, len(f.parts[part_no]) + 1)) AS ring_no) AS r)
, sides AS (
  SELECT id, iso3, part_no, ring_no, radians(ring[i][1]) AS x1, radians(ring[i + 1][1]) AS x2,
         radians(ring[i][2]) AS y1, radians(ring[i + 1][2]) AS y2
  FROM rings, LATERAL (SELECT unnest(range(1, len(ring))) AS i) AS steps)
, ring_areas AS (
  SELECT id, iso3, part_no, ring_no,
         abs(sum((x2 - x1) * CASE WHEN y1 = y2 THEN sin(y1) ELSE (cos(y1) - cos(y2)) / (y2 - y1) END)) AS area
  FROM sides GROUP BY id, iso3, part_no, ring_no)
, areas AS (
  SELECT iso3, sum(CASE WHEN ring_no = 1 THEN area ELSE -area END) * 6371.0088 * 6371.0088 AS area_km2
  FROM ring_areas GROUP BY iso3)
, t AS (SELECT country_code, coalesce(sum(co2_ok), 0) AS co2 FROM fact WHERE year = 2022 GROUP BY country_code)
SELECT a.iso3, a.area_km2, t.co2, CASE WHEN a.area_km2 > 0 THEN t.co2 / a.area_km2 END AS co2_per_km2
FROM areas AS a LEFT JOIN t ON t.country_code = a.iso3
