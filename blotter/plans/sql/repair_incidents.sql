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
joined AS (
  SELECT cur.*, b.district AS b_district, b.ward AS b_ward, b.community_area AS b_area,
         o.primary_type AS o_type, o.description AS o_description, o.fbi_code AS o_fbi,
         CAST(year(occurred_at) AS INTEGER) AS o_year
  FROM cur LEFT JOIN beats b ON b.beat = cur.beat LEFT JOIN offense_codes o ON o.iucr = cur.iucr
)
SELECT id, coalesce(district, b_district) AS district, coalesce(ward, b_ward) AS ward,
       coalesce(community_area, b_area) AS community_area, coalesce(primary_type, o_type) AS primary_type,
       coalesce(description, o_description) AS description, coalesce(fbi_code, o_fbi) AS fbi_code,
       coalesce(year, o_year) AS year,
       list_filter([CASE WHEN community_area IS NULL AND b_area IS NOT NULL THEN 'community_area' END,
                    CASE WHEN description IS NULL AND o_description IS NOT NULL THEN 'description' END,
                    CASE WHEN district IS NULL AND b_district IS NOT NULL THEN 'district' END,
                    CASE WHEN fbi_code IS NULL AND o_fbi IS NOT NULL THEN 'fbi_code' END,
                    CASE WHEN primary_type IS NULL AND o_type IS NOT NULL THEN 'primary_type' END,
                    CASE WHEN ward IS NULL AND b_ward IS NOT NULL THEN 'ward' END,
                    CASE WHEN year IS NULL AND o_year IS NOT NULL THEN 'year' END], lambda f: f IS NOT NULL) AS filled,
       case_number IS NOT NULL AND date IS NOT NULL AND block IS NOT NULL AND iucr IS NOT NULL
         AND location_description IS NOT NULL AND arrest IS NOT NULL AND domestic IS NOT NULL AND beat IS NOT NULL
         AND x_coordinate IS NOT NULL AND y_coordinate IS NOT NULL AND updated_on IS NOT NULL AND latitude IS NOT NULL
         AND longitude IS NOT NULL AND location IS NOT NULL AND coalesce(district, b_district) IS NOT NULL
         AND coalesce(ward, b_ward) IS NOT NULL AND coalesce(community_area, b_area) IS NOT NULL
         AND coalesce(primary_type, o_type) IS NOT NULL AND coalesce(description, o_description) IS NOT NULL
         AND coalesce(fbi_code, o_fbi) IS NOT NULL AND coalesce(year, o_year) IS NOT NULL AS complete
FROM joined
