WITH vsizes AS (
  SELECT snapshot_date, table_name, count(DISTINCT pnum) * count(DISTINCT variable) AS total
  FROM cell_flags WHERE dimension = 'Validity' GROUP BY ALL
), dup AS (
  SELECT snapshot_date, table_name, count(*) AS total, count(*) FILTER (WHERE is_duplicate) AS d
  FROM dup_flags GROUP BY ALL
), scores AS (
  SELECT snapshot_date, 'Uniqueness' AS dimension, table_name, (total - d) / total * 100.0 AS score FROM dup
  UNION ALL
  SELECT snapshot_date, dimension, table_name,
         coalesce(sum(CASE WHEN isnan(flag) THEN NULL ELSE flag END), 0) / count(*) * 100.0
  FROM cell_flags WHERE dimension IN ('Completeness', 'Accuracy') GROUP BY ALL
  UNION ALL
  SELECT snapshot_date, 'Validity', table_name, sum(lower) / any_value(z.total) * 100.0 FROM (
    SELECT snapshot_date, table_name, pnum, variable, min(CASE WHEN flag = 0 THEN 0 ELSE 1 END) AS lower
    FROM cell_flags WHERE dimension = 'Validity' AND pnum IS NOT NULL GROUP BY ALL
  ) JOIN vsizes z USING (snapshot_date, table_name) GROUP BY ALL
), names AS (
  SELECT * FROM (VALUES ('Uniqueness', 'Unique', 'Duplicate'), ('Completeness', 'Complete', 'Null'),
                        ('Validity', 'Valid', 'Invalid'), ('Accuracy', 'Accurate', 'Inaccurate')) t(dimension, pass, fail)
)
SELECT snapshot_date, dimension, table_name, pass AS status, score AS percentage,
       printf('%.1f', score) || '%' AS label
FROM scores JOIN names USING (dimension)
UNION ALL
SELECT snapshot_date, dimension, table_name, fail, 100.0 - score, CAST(NULL AS VARCHAR)
FROM scores JOIN names USING (dimension)
