SELECT 'id' AS column_name, count(*) AS row_count, count(*) - count(id) AS null_count, count(DISTINCT id) AS distinct_count FROM incidents
UNION ALL
SELECT 'case_number' AS column_name, count(*) AS row_count, count(*) - count(case_number) AS null_count, count(DISTINCT case_number) AS distinct_count FROM incidents
UNION ALL
SELECT 'date' AS column_name, count(*) AS row_count, count(*) - count(date) AS null_count, count(DISTINCT date) AS distinct_count FROM incidents
UNION ALL
SELECT 'block' AS column_name, count(*) AS row_count, count(*) - count(block) AS null_count, count(DISTINCT block) AS distinct_count FROM incidents
UNION ALL
SELECT 'iucr' AS column_name, count(*) AS row_count, count(*) - count(iucr) AS null_count, count(DISTINCT iucr) AS distinct_count FROM incidents
UNION ALL
SELECT 'primary_type' AS column_name, count(*) AS row_count, count(*) - count(primary_type) AS null_count, count(DISTINCT primary_type) AS distinct_count FROM incidents
UNION ALL
SELECT 'description' AS column_name, count(*) AS row_count, count(*) - count(description) AS null_count, count(DISTINCT description) AS distinct_count FROM incidents
UNION ALL
SELECT 'location_description' AS column_name, count(*) AS row_count, count(*) - count(location_description) AS null_count, count(DISTINCT location_description) AS distinct_count FROM incidents
UNION ALL
SELECT 'arrest' AS column_name, count(*) AS row_count, count(*) - count(arrest) AS null_count, count(DISTINCT arrest) AS distinct_count FROM incidents
UNION ALL
SELECT 'domestic' AS column_name, count(*) AS row_count, count(*) - count(domestic) AS null_count, count(DISTINCT domestic) AS distinct_count FROM incidents
UNION ALL
SELECT 'beat' AS column_name, count(*) AS row_count, count(*) - count(beat) AS null_count, count(DISTINCT beat) AS distinct_count FROM incidents
UNION ALL
SELECT 'district' AS column_name, count(*) AS row_count, count(*) - count(district) AS null_count, count(DISTINCT district) AS distinct_count FROM incidents
UNION ALL
SELECT 'ward' AS column_name, count(*) AS row_count, count(*) - count(ward) AS null_count, count(DISTINCT ward) AS distinct_count FROM incidents
UNION ALL
SELECT 'community_area' AS column_name, count(*) AS row_count, count(*) - count(community_area) AS null_count, count(DISTINCT community_area) AS distinct_count FROM incidents
UNION ALL
SELECT 'fbi_code' AS column_name, count(*) AS row_count, count(*) - count(fbi_code) AS null_count, count(DISTINCT fbi_code) AS distinct_count FROM incidents
UNION ALL
SELECT 'x_coordinate' AS column_name, count(*) AS row_count, count(*) - count(x_coordinate) AS null_count, count(DISTINCT x_coordinate) AS distinct_count FROM incidents
UNION ALL
SELECT 'y_coordinate' AS column_name, count(*) AS row_count, count(*) - count(y_coordinate) AS null_count, count(DISTINCT y_coordinate) AS distinct_count FROM incidents
UNION ALL
SELECT 'year' AS column_name, count(*) AS row_count, count(*) - count(year) AS null_count, count(DISTINCT year) AS distinct_count FROM incidents
UNION ALL
SELECT 'updated_on' AS column_name, count(*) AS row_count, count(*) - count(updated_on) AS null_count, count(DISTINCT updated_on) AS distinct_count FROM incidents
UNION ALL
SELECT 'latitude' AS column_name, count(*) AS row_count, count(*) - count(latitude) AS null_count, count(DISTINCT latitude) AS distinct_count FROM incidents
UNION ALL
SELECT 'longitude' AS column_name, count(*) AS row_count, count(*) - count(longitude) AS null_count, count(DISTINCT longitude) AS distinct_count FROM incidents
UNION ALL
SELECT 'location' AS column_name, count(*) AS row_count, count(*) - count(location) AS null_count, count(DISTINCT location) AS distinct_count FROM incidents
