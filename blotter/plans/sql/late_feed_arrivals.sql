WITH typed AS (
  SELECT TRY_CAST(unique_key AS BIGINT) AS id, case_number,
         try_strptime(date, '%Y-%m-%d %H:%M:%S UTC') AS occurred_at,
         block, iucr, primary_type, description, location_description, arrest, domestic,
         TRY_CAST(beat AS INTEGER) AS beat, TRY_CAST(district AS INTEGER) AS district,
         TRY_CAST(ward AS INTEGER) AS ward, TRY_CAST(community_area AS INTEGER) AS community_area,
         fbi_code, TRY_CAST(x_coordinate AS DOUBLE) AS x_coordinate, TRY_CAST(y_coordinate AS DOUBLE) AS y_coordinate,
         TRY_CAST(year AS INTEGER) AS year, try_strptime(updated_on, '%Y-%m-%d %H:%M:%S UTC') AS updated_at,
         TRY_CAST(latitude AS DOUBLE) AS latitude, TRY_CAST(longitude AS DOUBLE) AS longitude, location, received_at
  FROM incident_feed
  WHERE TRY_CAST(unique_key AS BIGINT) IS NOT NULL
)
, firsts AS (
  SELECT id, received_at, occurred_at,
         row_number() OVER (PARTITION BY id ORDER BY received_at ASC, occurred_at ASC NULLS LAST) AS r
  FROM typed
),
late AS (
  SELECT id, occurred_at, date_diff('microsecond', occurred_at, received_at) / 86400000000.0 AS delay_days
  FROM firsts
  WHERE r = 1 AND occurred_at IS NOT NULL AND id NOT IN (SELECT id FROM incidents)
)
SELECT CAST(year(occurred_at) AS INTEGER) AS year, count(*) AS late_ids, max(delay_days) AS max_delay_days
FROM late
WHERE delay_days > 30
GROUP BY ALL
