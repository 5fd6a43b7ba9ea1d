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
),
records AS (
  SELECT id, try_strptime(date, '%m/%d/%Y %I:%M:%S %p') AS occurred_at, try_strptime(updated_on, '%m/%d/%Y %I:%M:%S %p') AS updated_at,
         primary_type, arrest, 1 AS stored, CAST(NULL AS TIMESTAMP) AS received_at
  FROM incidents
  UNION ALL
  SELECT id, occurred_at, updated_at, primary_type, arrest, 0, received_at FROM typed
),
latest AS (
  SELECT *, rank() OVER (PARTITION BY id ORDER BY updated_at DESC NULLS LAST, stored DESC, received_at DESC NULLS LAST) AS r
  FROM records
),
known AS (
  SELECT id, min(occurred_at) AS occurred_at, min(primary_type) AS primary_type
  FROM latest
  WHERE r = 1
  GROUP BY id
  HAVING count(DISTINCT occurred_at) = 1 AND count(DISTINCT primary_type) = 1 AND count(occurred_at) = count(*) AND count(primary_type) = count(*)
),
ends AS (
  SELECT id, coalesce(bool_or(arrest), false) AS arrested,
         CASE WHEN bool_or(arrest) THEN min(updated_at) FILTER (WHERE arrest) ELSE (SELECT max(updated_at) FROM records) END AS ended_at
  FROM records
  GROUP BY id
),
followed AS (
  SELECT primary_type, CAST(floor((epoch(ended_at) - epoch(occurred_at)) / 86400) AS INTEGER) AS days, arrested
  FROM known
  JOIN ends USING (id)
  WHERE ended_at >= occurred_at
),
counts AS (
  SELECT primary_type, days, count(*) AS n, count(*) FILTER (WHERE arrested) AS arrests FROM followed GROUP BY ALL
),
risks AS (
  SELECT *, CAST(sum(n) OVER (PARTITION BY primary_type ORDER BY days DESC) AS BIGINT) AS at_risk FROM counts
)
SELECT primary_type, days, at_risk, arrests,
       1 - product(1 - arrests / at_risk) OVER (PARTITION BY primary_type ORDER BY days) AS arrested_share
FROM risks
WHERE arrests > 0
