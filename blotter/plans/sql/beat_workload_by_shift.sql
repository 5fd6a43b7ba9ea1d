WITH ranked AS (
  SELECT *,
         row_number() OVER (PARTITION BY id ORDER BY try_strptime(updated_on, '%m/%d/%Y %I:%M:%S %p') DESC NULLS LAST) AS rn
  FROM incidents
),
cur AS (
  SELECT beat, try_strptime(date, '%m/%d/%Y %I:%M:%S %p') AS occurred_at
  FROM ranked
  WHERE rn = 1
),
counts AS (
  SELECT beat, CAST(floor(hour(occurred_at) / 8) + 1 AS INTEGER) AS shift, count(*) AS incidents
  FROM cur
  WHERE beat IS NOT NULL AND occurred_at IS NOT NULL
  GROUP BY ALL
)
SELECT beat, shift, incidents, incidents / sum(incidents) OVER (PARTITION BY beat) * 100.0 AS share_pct
FROM counts
