WITH loaded AS (
  SELECT *
  FROM incidents
  WHERE id IS NOT NULL
    AND case_number IS NOT NULL
    AND date IS NOT NULL
    AND block IS NOT NULL
    AND iucr IS NOT NULL
    AND primary_type IS NOT NULL
    AND description IS NOT NULL
    AND location_description IS NOT NULL
    AND arrest IS NOT NULL
    AND domestic IS NOT NULL
    AND beat IS NOT NULL
    AND district IS NOT NULL
    AND ward IS NOT NULL
    AND community_area IS NOT NULL
    AND fbi_code IS NOT NULL
    AND x_coordinate IS NOT NULL
    AND y_coordinate IS NOT NULL
    AND year IS NOT NULL
    AND updated_on IS NOT NULL
    AND latitude IS NOT NULL
    AND longitude IS NOT NULL
    AND location IS NOT NULL
)
SELECT id,
       [CAST(dense_rank() OVER (ORDER BY primary_type COLLATE "C") - 1 AS DOUBLE),
        CASE WHEN domestic THEN 1.0 ELSE 0.0 END,
        CAST(beat AS DOUBLE),
        CAST(dense_rank() OVER (ORDER BY district) - 1 AS DOUBLE),
        CAST(ward AS DOUBLE), CAST(community_area AS DOUBLE), CAST(year AS DOUBLE)] AS features
FROM loaded
