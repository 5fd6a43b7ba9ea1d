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
SELECT year, count(*) AS incidents,
       min(date_diff('microsecond', occurred_at, updated_at) / 86400000000.0) AS min_delay_days,
       avg(date_diff('microsecond', occurred_at, updated_at) / 86400000000.0) AS avg_delay_days,
       max(date_diff('microsecond', occurred_at, updated_at) / 86400000000.0) AS max_delay_days
FROM cur
WHERE occurred_at IS NOT NULL AND updated_at IS NOT NULL AND year IS NOT NULL
GROUP BY year
