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
SELECT district, rank, primary_type, incident_count FROM (
  SELECT district, primary_type, incident_count,
         CAST(row_number() OVER (PARTITION BY district ORDER BY incident_count DESC, primary_type ASC) AS INTEGER) AS rank
  FROM (SELECT district, primary_type, count(*) AS incident_count FROM cur
        WHERE district IS NOT NULL AND primary_type IS NOT NULL GROUP BY ALL) counts
) ranked
WHERE rank <= 3
