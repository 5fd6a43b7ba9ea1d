WITH ranked AS (
  SELECT id, try_strptime(updated_on, '%m/%d/%Y %I:%M:%S %p') AS updated_at,
         row_number() OVER (PARTITION BY id ORDER BY try_strptime(updated_on, '%m/%d/%Y %I:%M:%S %p') DESC NULLS LAST) AS rn
  FROM incidents
),
cur AS (SELECT id, updated_at FROM ranked WHERE rn = 1),
typed AS (
  SELECT TRY_CAST(unique_key AS BIGINT) AS id,
         try_strptime(date, '%Y-%m-%d %H:%M:%S UTC') AS occurred_at,
         try_strptime(updated_on, '%Y-%m-%d %H:%M:%S UTC') AS updated_at
  FROM incident_feed
  WHERE TRY_CAST(unique_key AS BIGINT) IS NOT NULL
),
revisions AS (
  SELECT t.occurred_at, date_diff('microsecond', c.updated_at, t.updated_at) / 86400000000.0 AS lag_days
  FROM typed t
  JOIN cur c ON c.id = t.id
  WHERE t.updated_at > c.updated_at
)
SELECT CAST(year(occurred_at) AS INTEGER) AS year, count(*) AS revisions,
       min(lag_days) AS min_lag_days, avg(lag_days) AS avg_lag_days, max(lag_days) AS max_lag_days
FROM revisions
GROUP BY ALL
