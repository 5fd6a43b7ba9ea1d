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
SELECT CASE grouping(district, beat) WHEN 0 THEN 'beat' WHEN 1 THEN 'district' ELSE 'all' END AS level,
       district, beat, count(*) AS incident_count
FROM cur
WHERE district IS NOT NULL AND beat IS NOT NULL
GROUP BY ROLLUP (district, beat)
