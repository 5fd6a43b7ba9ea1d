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
)
SELECT district, year, count(*) AS incidents, count(*) FILTER (WHERE arrest) AS arrests,
       count(*) FILTER (WHERE arrest) / count(*) * 100.0 AS arrest_pct
FROM cur
WHERE district IS NOT NULL AND year IS NOT NULL AND arrest IS NOT NULL
GROUP BY district, year
