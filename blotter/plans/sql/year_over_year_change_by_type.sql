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
, counts AS (
  SELECT primary_type, year, count(*) AS incident_count
  FROM cur
  WHERE primary_type IS NOT NULL AND year IS NOT NULL
  GROUP BY ALL
)
SELECT c.primary_type, c.year, c.incident_count, coalesce(p.incident_count, 0) AS prev_count,
       CASE WHEN coalesce(p.incident_count, 0) > 0
            THEN (c.incident_count - p.incident_count) / p.incident_count * 100.0 END AS change_pct
FROM counts c
LEFT JOIN counts p ON p.primary_type = c.primary_type AND p.year = c.year - 1
