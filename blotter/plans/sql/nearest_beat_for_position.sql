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
, pairs AS (
  SELECT c.id, c.beat, b.beat AS candidate,
         sqrt(pow(c.latitude - b.center_latitude, 2) + pow(c.longitude - b.center_longitude, 2)) AS d
  FROM cur c, beats b
  WHERE c.latitude IS NOT NULL AND c.longitude IS NOT NULL
)
SELECT id, beat, candidate AS nearest_beat, d AS distance_deg
FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY d ASC, candidate ASC) AS r FROM pairs) ranked
WHERE r = 1
