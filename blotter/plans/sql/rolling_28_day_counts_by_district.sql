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
, daily AS (
  SELECT district, CAST(occurred_at AS DATE) AS day, count(*) AS day_count
  FROM cur
  WHERE district IS NOT NULL AND occurred_at IS NOT NULL
  GROUP BY ALL
)
SELECT district, day, day_count,
       CAST(sum(day_count) OVER (PARTITION BY district ORDER BY day
                                 RANGE BETWEEN INTERVAL 27 DAYS PRECEDING AND CURRENT ROW) AS BIGINT) AS rolling_28
FROM daily
