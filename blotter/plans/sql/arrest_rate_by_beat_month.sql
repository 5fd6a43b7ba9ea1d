WITH ranked AS (
  SELECT *,
         row_number() OVER (PARTITION BY id ORDER BY try_strptime(updated_on, '%m/%d/%Y %I:%M:%S %p') DESC NULLS LAST) AS rn
  FROM incidents
),
cur AS (
  SELECT beat, arrest, try_strptime(date, '%m/%d/%Y %I:%M:%S %p') AS occurred_at
  FROM ranked
  WHERE rn = 1
)
SELECT beat, CAST(year(occurred_at) AS INTEGER) AS year, CAST(month(occurred_at) AS INTEGER) AS month,
       count(*) AS incidents, count(*) FILTER (WHERE arrest) AS arrests,
       count(*) FILTER (WHERE arrest) / count(*) * 100.0 AS arrest_pct
FROM cur
WHERE beat IS NOT NULL AND occurred_at IS NOT NULL AND arrest IS NOT NULL
GROUP BY ALL
