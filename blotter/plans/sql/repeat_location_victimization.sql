WITH ranked AS (
  SELECT *,
         row_number() OVER (PARTITION BY id ORDER BY try_strptime(updated_on, '%m/%d/%Y %I:%M:%S %p') DESC NULLS LAST) AS rn
  FROM incidents
),
cur AS (
  SELECT * EXCLUDE (rn), try_strptime(date, '%m/%d/%Y %I:%M:%S %p') AS occurred_at
  FROM ranked
  WHERE rn = 1
),
places AS (
  SELECT upper(trim(regexp_replace(block, '[\s\x{00A0}]+', ' ', 'g'))) AS block,
         upper(trim(regexp_replace(location_description, '[\s\x{00A0}]+', ' ', 'g'))) AS location_description, occurred_at
  FROM cur
  WHERE block IS NOT NULL AND location_description IS NOT NULL AND occurred_at IS NOT NULL
),
gaps AS (
  SELECT p.*, epoch(p.occurred_at) - (SELECT max(epoch(e.occurred_at)) FROM places e
                                      WHERE e.block = p.block AND e.location_description = p.location_description
                                        AND e.occurred_at < p.occurred_at) AS gap
  FROM places p
)
SELECT block, location_description, count(*) AS incident_count, count(*) FILTER (gap <= 2592000) AS repeat_count,
       min(gap) / 86400 AS shortest_gap_days, max(occurred_at) FILTER (gap <= 2592000) AS last_repeat_at
FROM gaps
GROUP BY ALL
HAVING count(*) FILTER (gap <= 2592000) > 0
