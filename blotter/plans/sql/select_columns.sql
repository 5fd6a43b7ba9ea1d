SELECT id, year, arrest, upper(trim(primary_type)) AS primary_type_clean
FROM incidents
