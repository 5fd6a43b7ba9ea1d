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
SELECT block, CAST(occurred_at AS DATE) AS day, count(*) AS incident_count, list_sort(list(DISTINCT id)) AS ids
FROM cur
WHERE block IS NOT NULL AND occurred_at IS NOT NULL
GROUP BY ALL
HAVING count(*) >= 3
