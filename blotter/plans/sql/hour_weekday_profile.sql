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
, counts AS (
  SELECT CAST(isodow(occurred_at) AS INTEGER) AS weekday, CAST(hour(occurred_at) AS INTEGER) AS hour, count(*) AS incident_count
  FROM cur
  WHERE occurred_at IS NOT NULL
  GROUP BY ALL
)
SELECT weekday, hour, incident_count, incident_count / sum(incident_count) OVER () * 100.0 AS share_pct
FROM counts
