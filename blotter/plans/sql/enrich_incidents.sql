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
SELECT c.id, c.beat, c.district, b.district AS beat_district, c.community_area, a.name AS area_name,
       c.iucr, o.index_code
FROM cur c
LEFT JOIN beats b ON b.beat = c.beat
LEFT JOIN community_areas a ON a.community_area = c.community_area
LEFT JOIN offense_codes o ON o.iucr = c.iucr
