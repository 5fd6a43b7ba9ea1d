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
coded AS (
  SELECT row_number() OVER () AS rid, id,
         CASE WHEN arrest THEN 1.0 ELSE 0.0 END AS label,
         dense_rank() OVER (ORDER BY primary_type COLLATE "C") - 1 AS f1,
         CASE WHEN domestic THEN 1 ELSE 0 END AS f2,
         beat AS f3,
         dense_rank() OVER (ORDER BY district) - 1 AS f4,
         ward AS f5, community_area AS f6, year AS f7,
         (('0x' || substr(md5('100:' || CAST(id AS VARCHAR)), 1, 8))::BIGINT % 100) < 70 AS is_train
  FROM loaded
),
stats AS (
  SELECT label AS c, count(*) AS n_c, sum(f1) AS s1, sum(f2) AS s2, sum(f3) AS s3, sum(f4) AS s4,
         sum(f5) AS s5, sum(f6) AS s6, sum(f7) AS s7
  FROM coded WHERE is_train GROUP BY label
),
totals AS (SELECT sum(n_c) AS n, count(*) AS k FROM stats),
model AS (
  SELECT c, ln((n_c + 1.0) / (n + k)) AS prior,
         ln((s1 + 1.0) / (s1 + s2 + s3 + s4 + s5 + s6 + s7 + 7.0)) AS t1,
         ln((s2 + 1.0) / (s1 + s2 + s3 + s4 + s5 + s6 + s7 + 7.0)) AS t2,
         ln((s3 + 1.0) / (s1 + s2 + s3 + s4 + s5 + s6 + s7 + 7.0)) AS t3,
         ln((s4 + 1.0) / (s1 + s2 + s3 + s4 + s5 + s6 + s7 + 7.0)) AS t4,
         ln((s5 + 1.0) / (s1 + s2 + s3 + s4 + s5 + s6 + s7 + 7.0)) AS t5,
         ln((s6 + 1.0) / (s1 + s2 + s3 + s4 + s5 + s6 + s7 + 7.0)) AS t6,
         ln((s7 + 1.0) / (s1 + s2 + s3 + s4 + s5 + s6 + s7 + 7.0)) AS t7
  FROM stats, totals
),
scored AS (
  SELECT t.rid, t.id, t.label, m.c,
         m.prior + t.f1 * m.t1 + t.f2 * m.t2 + t.f3 * m.t3 + t.f4 * m.t4 + t.f5 * m.t5 + t.f6 * m.t6 + t.f7 * m.t7 AS score
  FROM coded t, model m
  WHERE NOT t.is_train
),
predictions AS (
  SELECT label, CAST(c AS DOUBLE) AS prediction
  FROM (SELECT *, row_number() OVER (PARTITION BY rid ORDER BY score DESC, c ASC) AS r FROM scored) ranked
  WHERE r = 1
)
SELECT CAST(count(*) FILTER (WHERE label = prediction) AS DOUBLE) / count(*) AS accuracy
FROM predictions
