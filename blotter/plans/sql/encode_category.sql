SELECT i.id, i.primary_type, CAST(d.code AS INTEGER) AS primary_type_code
FROM incidents i
JOIN (SELECT primary_type, row_number() OVER (ORDER BY primary_type COLLATE "C") - 1 AS code
      FROM (SELECT DISTINCT primary_type FROM incidents WHERE primary_type IS NOT NULL) v) d
  ON i.primary_type = d.primary_type
