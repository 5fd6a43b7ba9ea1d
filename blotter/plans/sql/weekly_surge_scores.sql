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
weekly AS (
  SELECT district, primary_type, CAST(date_trunc('week', occurred_at) AS DATE) AS week_start, count(*) AS incident_count
  FROM cur
  WHERE district IS NOT NULL AND primary_type IS NOT NULL AND occurred_at IS NOT NULL
  GROUP BY ALL
),
calendar AS (
  SELECT CAST(unnest(generate_series(min(week_start), max(week_start), INTERVAL 7 DAYS)) AS DATE) AS week_start FROM weekly
),
every_week AS (
  SELECT g.district, g.primary_type, c.week_start, w.incident_count, coalesce(w.incident_count, 0) AS n
  FROM (SELECT DISTINCT district, primary_type FROM weekly) g
  CROSS JOIN calendar c
  LEFT JOIN weekly w ON w.district = g.district AND w.primary_type = g.primary_type AND w.week_start = c.week_start
),
scored AS (
  SELECT *, avg(n) OVER past AS usual_count, stddev_samp(n) OVER past AS deviation
  FROM every_week
  WINDOW past AS (PARTITION BY district, primary_type ORDER BY week_start ROWS BETWEEN 52 PRECEDING AND 1 PRECEDING)
)
SELECT district, primary_type, week_start, incident_count, usual_count,
       CASE WHEN deviation > 0 THEN (incident_count - usual_count) / deviation END AS surge_score
FROM scored
WHERE incident_count IS NOT NULL AND week_start >= (SELECT min(week_start) + 364 FROM calendar)
