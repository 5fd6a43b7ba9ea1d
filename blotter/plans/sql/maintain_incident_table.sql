WITH stored AS (
  SELECT id, max(try_strptime(updated_on, '%m/%d/%Y %I:%M:%S %p')) AS updated_at
  FROM incidents
  GROUP BY id
)
, delivered AS (
  SELECT TRY_CAST(unique_key AS BIGINT) AS id, year(received_at) AS received_year,
         max(try_strptime(updated_on, '%Y-%m-%d %H:%M:%S UTC')) AS updated_at
  FROM incident_feed
  WHERE TRY_CAST(unique_key AS BIGINT) IS NOT NULL
  GROUP BY ALL
)
, compared AS (
  -- Each id's latest update in a year's delivery, beside the latest one known before.
  SELECT d.received_year, s.id IS NULL AND lag(d.id) OVER earlier IS NULL AS is_new,
         coalesce(d.updated_at, TIMESTAMP '0001-01-01') AS updated_at,
         greatest(coalesce(s.updated_at, TIMESTAMP '0001-01-01'),
                  coalesce(max(d.updated_at) OVER (PARTITION BY d.id ORDER BY d.received_year ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), TIMESTAMP '0001-01-01')) AS known
  FROM delivered d LEFT JOIN stored s ON s.id = d.id
  WINDOW earlier AS (PARTITION BY d.id ORDER BY d.received_year)
)
, runs AS (
  SELECT received_year, count(*) FILTER (WHERE is_new) AS inserted,
         count(*) FILTER (WHERE NOT is_new AND updated_at > known) AS updated
  FROM compared
  GROUP BY received_year
)
SELECT CAST(received_year AS INTEGER) AS received_year, inserted, updated,
       CAST((SELECT count(*) FROM stored) + sum(inserted) OVER (ORDER BY received_year) AS BIGINT) AS incidents
FROM runs
