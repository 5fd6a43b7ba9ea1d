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
, typed AS (
  SELECT TRY_CAST(unique_key AS BIGINT) AS id,
         try_strptime(date, '%Y-%m-%d %H:%M:%S UTC') AS occurred_at,
         try_strptime(updated_on, '%Y-%m-%d %H:%M:%S UTC') AS updated_at
  FROM incident_feed
  WHERE TRY_CAST(unique_key AS BIGINT) IS NOT NULL
),
classified AS (
  SELECT t.occurred_at,
         c.id IS NOT NULL AS known,
         t.updated_at IS NOT NULL AND (c.updated_at IS NULL OR t.updated_at > c.updated_at) AS newer
  FROM typed t
  LEFT JOIN cur c ON c.id = t.id
)
SELECT CAST(year(occurred_at) AS INTEGER) AS year,
       count(*) FILTER (WHERE NOT known) AS new_records,
       count(*) FILTER (WHERE known AND newer) AS revisions,
       count(*) FILTER (WHERE known AND NOT newer) AS stale_records
FROM classified
GROUP BY ALL
