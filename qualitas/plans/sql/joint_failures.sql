WITH f AS (
  SELECT DISTINCT snapshot_date, (dimension, table_name, variable) AS v, pnum FROM cell_flags
  WHERE pnum IS NOT NULL AND (flag = 0 OR (dimension <> 'Validity' AND (flag IS NULL OR isnan(flag))))
), n AS (SELECT snapshot_date, v, count(*) AS n FROM f GROUP BY ALL), p AS (
  SELECT a.snapshot_date, a.v AS va, b.v AS vb, count(*) AS n
  FROM f a JOIN f b ON a.snapshot_date = b.snapshot_date AND a.pnum = b.pnum AND a.v < b.v GROUP BY ALL
)
SELECT p.snapshot_date, va[1] AS dimension_a, va[2] AS table_a, va[3] AS variable_a,
       vb[1] AS dimension_b, vb[2] AS table_b, vb[3] AS variable_b,
       a.n AS patients_a, b.n AS patients_b, p.n AS patients_both, p.n / (a.n + b.n - p.n) AS overlap
FROM p JOIN n a ON a.snapshot_date = p.snapshot_date AND a.v = va JOIN n b ON b.snapshot_date = p.snapshot_date AND b.v = vb
