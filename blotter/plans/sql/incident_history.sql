WITH records AS (
  SELECT id, try_strptime(updated_on, '%m/%d/%Y %I:%M:%S %p') AS updated_at, arrest, iucr, primary_type,
         1 AS stored, CAST(NULL AS TIMESTAMP) AS received_at
  FROM incidents
  UNION ALL
  SELECT TRY_CAST(unique_key AS BIGINT), try_strptime(updated_on, '%Y-%m-%d %H:%M:%S UTC'), arrest, iucr, primary_type,
         0, received_at
  FROM incident_feed
  WHERE TRY_CAST(unique_key AS BIGINT) IS NOT NULL
),
states AS (
  SELECT *, row_number() OVER (PARTITION BY id, updated_at ORDER BY stored DESC, received_at DESC NULLS LAST) AS rn
  FROM records
),
marked AS (
  SELECT *, row_number() OVER w = 1 OR arrest IS DISTINCT FROM lag(arrest) OVER w OR iucr IS DISTINCT FROM lag(iucr) OVER w
            OR primary_type IS DISTINCT FROM lag(primary_type) OVER w AS starts
  FROM states
  WHERE rn = 1
  WINDOW w AS (PARTITION BY id ORDER BY updated_at NULLS FIRST)
)
SELECT id, updated_at AS valid_from, lead(updated_at) OVER (PARTITION BY id ORDER BY updated_at NULLS FIRST) AS valid_to,
       arrest, iucr, primary_type
FROM marked
WHERE starts
