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
placed AS (
  SELECT id, primary_type, x_coordinate AS x, y_coordinate AS y, occurred_at
  FROM cur
  WHERE primary_type IS NOT NULL AND occurred_at IS NOT NULL AND isfinite(x_coordinate) AND isfinite(y_coordinate)
)
SELECT a.id, a.primary_type, count(*) AS precursors, min(sqrt((a.x - b.x) ** 2 + (a.y - b.y) ** 2)) AS nearest_feet
FROM placed a
JOIN placed b ON a.primary_type = b.primary_type AND b.occurred_at < a.occurred_at
             AND b.occurred_at >= a.occurred_at - INTERVAL 336 HOURS
             AND sqrt((a.x - b.x) ** 2 + (a.y - b.y) ** 2) <= 1000
GROUP BY ALL
