SELECT id, count(*) AS versions, count(*) FILTER (WHERE arrest) AS true_versions
FROM (
  SELECT id, arrest FROM incidents
  UNION ALL
  SELECT TRY_CAST(unique_key AS BIGINT) AS id, arrest FROM incident_feed WHERE TRY_CAST(unique_key AS BIGINT) IS NOT NULL
) v
GROUP BY id
HAVING count(*) FILTER (WHERE arrest) > 0 AND count(*) FILTER (WHERE NOT arrest) > 0
