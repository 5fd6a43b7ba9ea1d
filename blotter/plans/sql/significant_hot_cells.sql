WITH ranked AS (
  SELECT *,
         row_number() OVER (PARTITION BY id ORDER BY try_strptime(updated_on, '%m/%d/%Y %I:%M:%S %p') DESC NULLS LAST) AS rn
  FROM incidents
),
cur AS (
  SELECT * EXCLUDE (rn, date, updated_on),
         try_strptime(date, '%m/%d/%Y %I:%M:%S %p') AS occurred_at,
         try_strptime(updated_on, '%m/%d/%Y %I:%M:%S %p') AS updated_at
  FROM ranked
  WHERE rn = 1
),
area AS (
  SELECT CAST(floor((min(center_latitude) - 0.05) * 100.0) AS BIGINT) AS south, CAST(floor((max(center_latitude) + 0.05) * 100.0) AS BIGINT) AS north,
         CAST(floor((min(center_longitude) - 0.05) * 100.0) AS BIGINT) AS west, CAST(floor((max(center_longitude) + 0.05) * 100.0) AS BIGINT) AS east
  FROM beats
),
cells AS (
  SELECT year, i, j, count(id) AS x
  FROM (SELECT DISTINCT year FROM cur WHERE year IS NOT NULL) years
  CROSS JOIN area
  CROSS JOIN LATERAL (SELECT unnest(generate_series(south, north)) AS i) lat
  CROSS JOIN LATERAL (SELECT unnest(generate_series(west, east)) AS j) lon
  LEFT JOIN (SELECT id, year AS y, floor(latitude * 100.0) AS a, floor(longitude * 100.0) AS b FROM cur) p ON p.y = year AND p.a = i AND p.b = j
  GROUP BY ALL
),
totals AS (
  SELECT year, count(*) AS n, avg(x) AS m, stddev_pop(x) AS d FROM cells GROUP BY year
),
around AS (
  SELECT c.year, c.i, c.j, c.x, sum(o.x) AS s, count(*) AS w
  FROM cells c
  JOIN (SELECT year, i + a AS i, j + b AS j, x FROM cells, (VALUES (-1), (0), (1)) p(a), (VALUES (-1), (0), (1)) q(b)) o USING (year, i, j)
  GROUP BY ALL
),
scored AS (
  SELECT year, CAST(i AS INTEGER) AS lat_cell, CAST(j AS INTEGER) AS lon_cell, x AS incident_count,
         (s - m * w) / (d * sqrt((n * w - w * w) / (n - 1))) AS z_score
  FROM around
  JOIN totals USING (year)
  WHERE d > 0
)
SELECT * FROM scored WHERE z_score >= 1.96
