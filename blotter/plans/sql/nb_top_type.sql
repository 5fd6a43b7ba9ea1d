WITH loaded AS (
  SELECT *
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
),
counts AS (SELECT year, location_description, primary_type, count(*) AS n FROM loaded GROUP BY ALL),
pairs AS (
  SELECT year, location_description, primary_type AS top_type
  FROM (SELECT *, row_number() OVER (PARTITION BY year, location_description ORDER BY n DESC, primary_type DESC) AS r FROM counts) x
  WHERE r = 1
),
task AS (
  SELECT row_number() OVER () AS rid, year, location_description, top_type AS label,
         year AS f1, dense_rank() OVER (ORDER BY location_description COLLATE "C") - 1 AS f2,
         (('0x' || substr(md5('100:' || CAST(year AS VARCHAR) || ':' || location_description), 1, 8))::BIGINT % 100) < 70 AS is_train
  FROM pairs
),
train_classes AS (
  SELECT label, count(*) AS n_c, row_number() OVER (ORDER BY count(*) DESC, label COLLATE "C" ASC) - 1 AS cls
  FROM task WHERE is_train GROUP BY label
),
stats AS (
  SELECT c.cls, c.label, c.n_c, sum(f1) AS s1, sum(f2) AS s2
  FROM task t JOIN train_classes c ON t.label = c.label
  WHERE t.is_train
  GROUP BY c.cls, c.label, c.n_c
),
totals AS (SELECT sum(n_c) AS n, count(*) AS k FROM stats),
model AS (
  SELECT cls, label, ln((n_c + 1.0) / (n + k)) AS prior,
         ln((s1 + 1.0) / (s1 + s2 + 2.0)) AS t1,
         ln((s2 + 1.0) / (s1 + s2 + 2.0)) AS t2
  FROM stats, totals
),
scored AS (
  SELECT t.rid, t.year, t.location_description, t.label, m.cls, m.label AS predicted, m.prior + t.f1 * m.t1 + t.f2 * m.t2 AS score
  FROM task t, model m
  WHERE NOT t.is_train
)
SELECT year, location_description, label, predicted AS prediction
FROM (SELECT *, row_number() OVER (PARTITION BY rid ORDER BY score DESC, cls ASC) AS r FROM scored) ranked
WHERE r = 1
