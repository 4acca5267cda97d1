WITH summed AS (
  SELECT snapshot_date, dimension, table_name, variable,
         coalesce(sum(CASE WHEN isnan(flag) THEN NULL ELSE flag END), 0.0) AS passed,
         count(*) AS total
  FROM cell_flags WHERE dimension IN ('Completeness', 'Accuracy') GROUP BY ALL
), rolled AS (
  SELECT snapshot_date, table_name, pnum, variable, min(CASE WHEN flag = 0 THEN 0 ELSE 1 END) AS lower
  FROM cell_flags WHERE dimension = 'Validity' AND pnum IS NOT NULL GROUP BY ALL
), keys AS (
  SELECT snapshot_date, table_name, count(DISTINCT pnum) AS n_keys
  FROM cell_flags WHERE dimension = 'Validity' GROUP BY ALL
), vars AS (
  SELECT DISTINCT snapshot_date, table_name, variable FROM cell_flags WHERE dimension = 'Validity'
), validity AS (
  SELECT v.snapshot_date, 'Validity' AS dimension, v.table_name, v.variable,
         CAST(coalesce(sum(r.lower), 0) AS DOUBLE) AS passed, any_value(k.n_keys) AS total
  FROM vars v JOIN keys k USING (snapshot_date, table_name)
  LEFT JOIN rolled r USING (snapshot_date, table_name, variable) GROUP BY ALL
), allv AS (SELECT * FROM summed UNION ALL SELECT * FROM validity)
SELECT snapshot_date, dimension, table_name, variable, passed, CAST(total AS BIGINT) AS total,
       CASE WHEN total = 0 THEN NULL ELSE passed / total * 100.0 END AS score
FROM allv
