WITH vsizes AS (
  SELECT snapshot_date, table_name, count(DISTINCT pnum) * count(DISTINCT variable) AS total
  FROM cell_flags WHERE dimension = 'Validity' GROUP BY ALL
), dup AS (
  SELECT snapshot_date, table_name, count(*) AS total, count(*) FILTER (WHERE is_duplicate) AS d
  FROM dup_flags GROUP BY ALL
), uniq AS (
  SELECT snapshot_date, 'Uniqueness' AS dimension, 'record' AS level, table_name, total - d AS passed, total, (total - d) / total * 100.0 AS score FROM dup
  UNION ALL
  SELECT snapshot_date, 'Uniqueness', 'record', NULL, sum(total) - sum(d), sum(total), (sum(total) - sum(d)) / sum(total) * 100.0 FROM dup GROUP BY snapshot_date
), ca AS (SELECT *, CASE WHEN isnan(flag) THEN NULL ELSE flag END AS f FROM cell_flags WHERE dimension IN ('Completeness', 'Accuracy')),
ca_table AS (
  SELECT snapshot_date, dimension, 'entity' AS level, table_name, coalesce(sum(f), 0) AS passed, count(*) AS total,
         coalesce(sum(f), 0) / count(*) * 100.0 AS score
  FROM ca GROUP BY ALL
), refused AS (
  SELECT DISTINCT snapshot_date, dimension FROM (
    SELECT snapshot_date, dimension, table_name, pnum, count(DISTINCT record_no) AS r FROM ca GROUP BY ALL
  ) WHERE r > 1
), ca_all AS (
  SELECT snapshot_date, dimension, 'entity' AS level, CAST(NULL AS VARCHAR) AS table_name,
         coalesce(sum(f), 0) + CASE WHEN dimension = 'Completeness' THEN 0 ELSE 1 END
            * (count(DISTINCT coalesce(CAST(pnum AS VARCHAR), '<null>')) * count(DISTINCT table_name || '.' || variable) - count(f)) AS passed,
         count(DISTINCT coalesce(CAST(pnum AS VARCHAR), '<null>')) * count(DISTINCT table_name || '.' || variable) AS total,
         (coalesce(sum(f), 0) + CASE WHEN dimension = 'Completeness' THEN 0 ELSE 1 END
            * (count(DISTINCT coalesce(CAST(pnum AS VARCHAR), '<null>')) * count(DISTINCT table_name || '.' || variable) - count(f)))
         / (count(DISTINCT coalesce(CAST(pnum AS VARCHAR), '<null>')) * count(DISTINCT table_name || '.' || variable)) * 100.0 AS score
  FROM ca WHERE (snapshot_date, dimension) NOT IN (SELECT (snapshot_date, dimension) FROM refused)
  GROUP BY snapshot_date, dimension
), rolled AS (
  SELECT snapshot_date, table_name, pnum, variable, min(CASE WHEN flag = 0 THEN 0 ELSE 1 END) AS lower
  FROM cell_flags WHERE dimension = 'Validity' AND pnum IS NOT NULL GROUP BY ALL
), v_table AS (
  SELECT snapshot_date, 'Validity' AS dimension, 'entity' AS level, table_name, sum(lower) AS passed, any_value(z.total) AS total,
         sum(lower) / any_value(z.total) * 100.0 AS score
  FROM rolled JOIN vsizes z USING (snapshot_date, table_name) GROUP BY ALL
), v_all AS (
  SELECT snapshot_date, 'Validity' AS dimension, 'entity' AS level, CAST(NULL AS VARCHAR) AS table_name,
         sum(lower) + count(DISTINCT pnum) * count(DISTINCT table_name || '.' || variable) - count(*) AS passed,
         count(DISTINCT pnum) * count(DISTINCT table_name || '.' || variable) AS total,
         (sum(lower) + count(DISTINCT pnum) * count(DISTINCT table_name || '.' || variable) - count(*))
         / (count(DISTINCT pnum) * count(DISTINCT table_name || '.' || variable)) * 100.0 AS score
  FROM rolled GROUP BY snapshot_date
), allr AS (
SELECT * FROM uniq UNION ALL SELECT * FROM ca_table UNION ALL SELECT * FROM ca_all
UNION ALL SELECT * FROM v_table UNION ALL SELECT * FROM v_all
)
SELECT snapshot_date, dimension, level, table_name, CAST(passed AS BIGINT) AS passed, CAST(total AS BIGINT) AS total, score FROM allr
