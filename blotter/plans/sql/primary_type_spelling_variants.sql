WITH counts AS (
  SELECT primary_type AS variant, count(*) AS rows,
         upper(trim(regexp_replace(primary_type, '[\s\x{00A0}\x{2007}\x{202F}]+', ' ', 'g'))) AS canonical
  FROM incidents
  WHERE primary_type IS NOT NULL
  GROUP BY primary_type
)
SELECT canonical, variant, rows
FROM counts
WHERE canonical IN (SELECT canonical FROM counts GROUP BY canonical HAVING count(*) > 1)
