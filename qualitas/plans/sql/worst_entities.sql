WITH d AS (
  SELECT snapshot_date, pnum, CASE WHEN is_duplicate THEN 1 ELSE 0 END AS f FROM dup_flags WHERE pnum IS NOT NULL
), c AS (
  SELECT snapshot_date, pnum,
         CASE WHEN dimension IN ('Completeness', 'Accuracy') AND (flag IS NULL OR isnan(flag) OR flag = 0) THEN 1 ELSE 0 END AS f
  FROM cell_flags WHERE pnum IS NOT NULL
), v AS (
  SELECT snapshot_date, pnum, 1 AS f FROM (
    SELECT snapshot_date, table_name, pnum, variable, min(CASE WHEN flag = 0 THEN 0 ELSE 1 END) AS lower
    FROM cell_flags WHERE dimension = 'Validity' AND pnum IS NOT NULL GROUP BY ALL
  ) WHERE lower = 0
), p AS (
  SELECT snapshot_date, pnum, sum(f) AS failures FROM (SELECT * FROM d UNION ALL SELECT * FROM c UNION ALL SELECT * FROM v)
  GROUP BY ALL
), r AS (
  SELECT *, row_number() OVER (PARTITION BY snapshot_date ORDER BY failures DESC, pnum) AS rank FROM p
)
SELECT snapshot_date, CAST(rank AS INTEGER) AS rank, pnum, CAST(failures AS BIGINT) AS failures FROM r WHERE rank <= 100
