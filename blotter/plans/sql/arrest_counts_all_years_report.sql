WITH loaded AS (
  SELECT
    id,
    case_number,
    try_strptime(date, '%m/%d/%Y %I:%M:%S %p') AS occurred_at,
    block,
    iucr,
    primary_type,
    description,
    location_description,
    arrest,
    domestic,
    beat,
    district,
    ward,
    community_area,
    fbi_code,
    x_coordinate,
    y_coordinate,
    year,
    updated_on,
    latitude,
    longitude,
    location,
    CAST(month(try_strptime(date, '%m/%d/%Y %I:%M:%S %p')) AS INTEGER) AS month,
    CAST(hour(try_strptime(date, '%m/%d/%Y %I:%M:%S %p')) AS INTEGER) AS hour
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
SELECT year,
       count(*) FILTER (WHERE arrest) AS arrests,
       count(*) FILTER (WHERE NOT arrest) AS non_arrests
FROM loaded
GROUP BY year
