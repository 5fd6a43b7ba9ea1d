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
, shares AS (
  SELECT community_area, count(*) AS incidents, count(*) FILTER (WHERE domestic) AS domestic_incidents
  FROM cur
  WHERE community_area IS NOT NULL AND domestic IS NOT NULL
  GROUP BY community_area
)
SELECT s.community_area, a.name, a.side, s.incidents, s.domestic_incidents,
       s.domestic_incidents / s.incidents * 100.0 AS domestic_pct
FROM shares s
LEFT JOIN community_areas a ON a.community_area = s.community_area
