WITH stored AS (
  SELECT DISTINCT id, try_strptime(updated_on, '%m/%d/%Y %I:%M:%S %p') AS updated_at, arrest, primary_type
  FROM incidents
)
, records AS (
  SELECT row_number() OVER () AS record, TRY_CAST(unique_key AS BIGINT) AS id, received_at,
         try_strptime(updated_on, '%Y-%m-%d %H:%M:%S UTC') AS updated_at, arrest, primary_type
  FROM incident_feed
  WHERE TRY_CAST(unique_key AS BIGINT) IS NOT NULL
)
SELECT r.id, r.received_at, r.updated_at, r.arrest, r.primary_type,
       s.updated_at AS table_updated_at, s.arrest AS table_arrest, s.primary_type AS table_primary_type
FROM records r LEFT JOIN stored s ON s.id = r.id AND s.updated_at <= r.received_at
QUALIFY row_number() OVER (PARTITION BY r.record
                           ORDER BY s.updated_at DESC NULLS LAST, s.arrest DESC NULLS LAST, s.primary_type DESC NULLS LAST) = 1
