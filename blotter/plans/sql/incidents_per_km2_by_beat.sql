WITH ranked AS (
  SELECT *,
         row_number() OVER (PARTITION BY id ORDER BY try_strptime(updated_on, '%m/%d/%Y %I:%M:%S %p') DESC NULLS LAST) AS rn,
         count(*) OVER (PARTITION BY id) AS version_count
  FROM incidents
),
cur AS (
  SELECT * EXCLUDE (rn, date, updated_on),
         try_strptime(date, '%m/%d/%Y %I:%M:%S %p') AS occurred_at,
         try_strptime(updated_on, '%m/%d/%Y %I:%M:%S %p') AS updated_at
  FROM ranked
  WHERE rn = 1
)
, counts AS (SELECT beat, count(*) AS n FROM cur WHERE beat IS NOT NULL GROUP BY beat)
SELECT b.beat, b.district, b.area_km2, coalesce(c.n, 0) AS incidents, coalesce(c.n, 0) / b.area_km2 AS per_km2
FROM beats b
LEFT JOIN counts c ON c.beat = b.beat
