WITH vsizes AS (
  SELECT snapshot_date, table_name, count(DISTINCT pnum) * count(DISTINCT variable) AS total
  FROM cell_flags WHERE dimension = 'Validity' GROUP BY ALL
), dup AS (
  SELECT snapshot_date, table_name, count(*) AS total, count(*) FILTER (WHERE is_duplicate) AS d
  FROM dup_flags GROUP BY ALL
), ca AS (SELECT *, CASE WHEN isnan(flag) THEN NULL ELSE flag END AS f FROM cell_flags WHERE dimension IN ('Completeness', 'Accuracy')),
refused AS (
  SELECT DISTINCT snapshot_date, dimension FROM (
    SELECT snapshot_date, dimension, table_name, pnum, count(DISTINCT record_no) AS r FROM ca GROUP BY ALL
  ) WHERE r > 1
), rolled AS (
  SELECT snapshot_date, table_name, pnum, variable, min(CASE WHEN flag = 0 THEN 0 ELSE 1 END) AS lower
  FROM cell_flags WHERE dimension = 'Validity' AND pnum IS NOT NULL GROUP BY ALL
), scores AS (
  SELECT snapshot_date, 'Uniqueness' AS dimension, table_name, (total - d) / total * 100.0 AS score FROM dup
  UNION ALL
  SELECT snapshot_date, 'Uniqueness', NULL, (sum(total) - sum(d)) / sum(total) * 100.0 FROM dup GROUP BY snapshot_date
  UNION ALL
  SELECT snapshot_date, dimension, table_name, coalesce(sum(f), 0) / count(*) * 100.0 FROM ca GROUP BY ALL
  UNION ALL
  SELECT snapshot_date, dimension, NULL,
         (coalesce(sum(f), 0) + CASE WHEN dimension = 'Completeness' THEN 0 ELSE 1 END
            * (count(DISTINCT coalesce(CAST(pnum AS VARCHAR), '<null>')) * count(DISTINCT table_name || '.' || variable) - count(f)))
         / (count(DISTINCT coalesce(CAST(pnum AS VARCHAR), '<null>')) * count(DISTINCT table_name || '.' || variable)) * 100.0
  FROM ca WHERE (snapshot_date, dimension) NOT IN (SELECT (snapshot_date, dimension) FROM refused)
  GROUP BY snapshot_date, dimension
  UNION ALL
  SELECT snapshot_date, 'Validity', table_name, sum(lower) / any_value(z.total) * 100.0 FROM rolled JOIN vsizes z USING (snapshot_date, table_name) GROUP BY ALL
  UNION ALL
  SELECT snapshot_date, 'Validity', NULL,
         (sum(lower) + count(DISTINCT pnum) * count(DISTINCT table_name || '.' || variable) - count(*))
         / (count(DISTINCT pnum) * count(DISTINCT table_name || '.' || variable)) * 100.0
  FROM rolled GROUP BY snapshot_date
)
SELECT snapshot_date, dimension, table_name, score,
       lag(snapshot_date) OVER w AS previous_date,
       lag(score) OVER w AS previous_score,
       score - lag(score) OVER w AS change
FROM scores
WINDOW w AS (PARTITION BY dimension, table_name ORDER BY snapshot_date)
