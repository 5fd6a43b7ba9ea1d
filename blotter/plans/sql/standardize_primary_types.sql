WITH ranked AS (
  SELECT *,
         row_number() OVER (PARTITION BY id ORDER BY try_strptime(updated_on, '%m/%d/%Y %I:%M:%S %p') DESC NULLS LAST) AS rn
  FROM incidents
),
cur AS (
  SELECT * EXCLUDE (rn, date, updated_on),
         try_strptime(date, '%m/%d/%Y %I:%M:%S %p') AS occurred_at,
         try_strptime(updated_on, '%m/%d/%Y %I:%M:%S %p') AS updated_at
  FROM ranked
  WHERE rn = 1
),
spelled AS (
  SELECT i.primary_type, upper(trim(regexp_replace(i.primary_type, '[\s\x{00A0}\x{2007}\x{202F}]+', ' ', 'g'))) AS form, o.primary_type AS coded
  FROM incidents i
  LEFT JOIN offense_codes o ON o.iucr = i.iucr
  WHERE i.primary_type IS NOT NULL
),
usual AS (
  SELECT form, coded, row_number() OVER (PARTITION BY form ORDER BY count(*) DESC, coded) AS r
  FROM spelled
  WHERE coded IS NOT NULL
  GROUP BY form, coded
),
listed AS (
  SELECT upper(trim(regexp_replace(primary_type, '[\s\x{00A0}\x{2007}\x{202F}]+', ' ', 'g'))) AS form, min(primary_type) AS listed
  FROM offense_codes
  GROUP BY 1
),
standard AS (
  SELECT DISTINCT s.primary_type, coalesce(l.listed, u.coded, s.form) AS standard_type
  FROM spelled s
  LEFT JOIN listed l ON l.form = s.form
  LEFT JOIN usual u ON u.form = s.form AND u.r = 1
)
SELECT c.id, c.primary_type, s.standard_type
FROM cur c
LEFT JOIN standard s ON s.primary_type = c.primary_type
