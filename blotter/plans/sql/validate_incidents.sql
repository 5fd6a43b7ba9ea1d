WITH box AS (
  SELECT min(center_latitude) - 0.05 AS lat_lo, max(center_latitude) + 0.05 AS lat_hi,
         min(center_longitude) - 0.05 AS lon_lo, max(center_longitude) + 0.05 AS lon_hi
  FROM beats
),
flagged AS (
  SELECT i.id,
         (i.id IS NULL OR i.case_number IS NULL OR i.date IS NULL OR i.block IS NULL OR i.iucr IS NULL OR i.primary_type IS NULL OR i.description IS NULL OR i.location_description IS NULL OR i.arrest IS NULL OR i.domestic IS NULL OR i.beat IS NULL OR i.district IS NULL OR i.ward IS NULL OR i.community_area IS NULL OR i.fbi_code IS NULL OR i.x_coordinate IS NULL OR i.y_coordinate IS NULL OR i.year IS NULL OR i.updated_on IS NULL OR i.latitude IS NULL OR i.longitude IS NULL OR i.location IS NULL) AS missing_field,
         (i.date IS NOT NULL AND try_strptime(i.date, '%m/%d/%Y %I:%M:%S %p') IS NULL) AS bad_date,
         coalesce(year(try_strptime(i.date, '%m/%d/%Y %I:%M:%S %p')) <> i.year, false) AS year_mismatch,
         (i.iucr IS NOT NULL AND o.iucr IS NULL) AS unknown_iucr,
         coalesce(b.district IS NOT NULL AND i.district <> b.district, false) AS district_mismatch,
         (i.latitude IS NOT NULL AND i.longitude IS NOT NULL
          AND NOT (i.latitude BETWEEN box.lat_lo AND box.lat_hi AND i.longitude BETWEEN box.lon_lo AND box.lon_hi)) AS outside_city
  FROM incidents i
  LEFT JOIN offense_codes o ON o.iucr = i.iucr
  LEFT JOIN beats b ON b.beat = i.beat
  CROSS JOIN box
)
SELECT DISTINCT id, rule FROM (
  SELECT id, 'missing_field' AS rule FROM flagged WHERE missing_field
  UNION ALL SELECT id, 'bad_date' FROM flagged WHERE bad_date
  UNION ALL SELECT id, 'year_mismatch' FROM flagged WHERE year_mismatch
  UNION ALL SELECT id, 'unknown_iucr' FROM flagged WHERE unknown_iucr
  UNION ALL SELECT id, 'district_mismatch' FROM flagged WHERE district_mismatch
  UNION ALL SELECT id, 'outside_city' FROM flagged WHERE outside_city
) rules
