SELECT id, domestic, CASE WHEN domestic THEN 1 ELSE 0 END AS domestic_flag
FROM incidents
