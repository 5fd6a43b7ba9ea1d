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
SELECT CAST(floor(latitude * 100.0) AS INTEGER) AS lat_cell, CAST(floor(longitude * 100.0) AS INTEGER) AS lon_cell,
       count(*) AS incident_count, count(*) FILTER (WHERE arrest) AS arrests
FROM cur
WHERE latitude IS NOT NULL AND longitude IS NOT NULL
GROUP BY ALL
