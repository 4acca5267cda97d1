WITH d AS (
  SELECT snapshot_date, pnum, CASE WHEN is_duplicate THEN 1 ELSE 0 END AS dup, 0 AS inc, 0 AS inv, 0 AS ina
  FROM dup_flags WHERE pnum IS NOT NULL
), c AS (
  SELECT snapshot_date, pnum, 0, 
         CASE WHEN dimension = 'Completeness' AND (flag IS NULL OR isnan(flag) OR flag = 0) THEN 1 ELSE 0 END,
         0,
         CASE WHEN dimension = 'Accuracy' AND (flag IS NULL OR isnan(flag) OR flag = 0) THEN 1 ELSE 0 END
  FROM cell_flags WHERE pnum IS NOT NULL
), v AS (
  SELECT snapshot_date, pnum, 0, 0, 1, 0 FROM (
    SELECT snapshot_date, table_name, pnum, variable, min(CASE WHEN flag = 0 THEN 0 ELSE 1 END) AS lower
    FROM cell_flags WHERE dimension = 'Validity' AND pnum IS NOT NULL GROUP BY ALL
  ) WHERE lower = 0
), allr AS (SELECT * FROM d UNION ALL SELECT * FROM c UNION ALL SELECT * FROM v)
SELECT snapshot_date, pnum, CAST(sum(dup) AS BIGINT) AS duplicate_records, CAST(sum(inc) AS BIGINT) AS incomplete_cells,
       CAST(sum(inv) AS BIGINT) AS invalid_cells, CAST(sum(ina) AS BIGINT) AS inaccurate_cells,
       CAST(sum(dup) + sum(inc) + sum(inv) + sum(ina) AS BIGINT) AS failures
FROM allr GROUP BY snapshot_date, pnum
