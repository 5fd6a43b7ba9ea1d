SELECT i.id, i.iucr, i.primary_type,
       CASE WHEN c.iucr IS NULL THEN 'unknown_code' ELSE 'type_mismatch' END AS reason
FROM incidents i
LEFT JOIN offense_codes c ON i.iucr = c.iucr
WHERE i.iucr IS NOT NULL
  AND (c.iucr IS NULL OR upper(trim(i.primary_type)) IS NULL OR upper(trim(i.primary_type)) <> c.primary_type)
