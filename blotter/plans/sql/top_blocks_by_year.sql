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
SELECT year, rank, block, incident_count FROM (
  SELECT year, block, incident_count,
         CAST(row_number() OVER (PARTITION BY year ORDER BY incident_count DESC, block ASC) AS INTEGER) AS rank
  FROM (SELECT year, block, count(*) AS incident_count FROM cur
        WHERE block IS NOT NULL AND year IS NOT NULL GROUP BY ALL) counts
) ranked
WHERE rank <= 10
