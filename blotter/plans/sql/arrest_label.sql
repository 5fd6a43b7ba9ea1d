SELECT id, arrest, CASE WHEN arrest THEN 1 ELSE 0 END AS label
FROM incidents
