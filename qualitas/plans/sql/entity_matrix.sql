WITH refused AS (
  SELECT DISTINCT snapshot_date, dimension FROM (
    SELECT snapshot_date, dimension, table_name, pnum, count(DISTINCT record_no) AS r
    FROM cell_flags WHERE dimension IN ('Completeness', 'Accuracy') GROUP BY ALL
  ) WHERE r > 1
), c AS (
  SELECT snapshot_date, dimension, pnum, table_name, variable, CASE WHEN isnan(flag) THEN NULL ELSE flag END AS value
  FROM cell_flags WHERE dimension IN ('Completeness', 'Accuracy')
    AND (snapshot_date, dimension) NOT IN (SELECT (snapshot_date, dimension) FROM refused)
  UNION ALL
  SELECT snapshot_date, 'Validity', pnum, table_name, variable, CAST(min(CASE WHEN flag = 0 THEN 0 ELSE 1 END) AS DOUBLE)
  FROM cell_flags WHERE dimension = 'Validity' AND pnum IS NOT NULL GROUP BY snapshot_date, pnum, table_name, variable
), ents AS (SELECT DISTINCT snapshot_date, dimension, pnum FROM c),
vars AS (SELECT DISTINCT snapshot_date, dimension, table_name, variable FROM c)
SELECT e.snapshot_date, e.dimension, e.pnum, v.table_name, v.variable,
       coalesce(c.value, CASE WHEN e.dimension = 'Completeness' THEN 0.0 ELSE 1.0 END) AS value
FROM ents e JOIN vars v USING (snapshot_date, dimension)
LEFT JOIN c ON c.snapshot_date = e.snapshot_date AND c.dimension = e.dimension AND c.table_name = v.table_name
  AND c.variable = v.variable AND c.pnum IS NOT DISTINCT FROM e.pnum
