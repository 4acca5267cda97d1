WITH u_keys AS (
  SELECT snapshot_date, table_name, pnum, count(*) AS n FROM dup_flags GROUP BY ALL
), u AS (
  SELECT k.snapshot_date, 'Uniqueness' AS dimension, k.table_name, sum(n) AS records, 0 AS variables,
         sum(CASE WHEN pnum IS NULL THEN n ELSE 0 END) AS null_pnum_records,
         count(*) FILTER (WHERE n > 1) AS repeated_pnums,
         any_value(b.blank) AS blank_flags, 0 AS odd_flags
  FROM u_keys k JOIN (SELECT snapshot_date, table_name, count(*) FILTER (WHERE is_duplicate IS NULL) AS blank
                      FROM dup_flags GROUP BY ALL) b USING (snapshot_date, table_name)
  GROUP BY k.snapshot_date, k.table_name
), recs AS (
  SELECT snapshot_date, dimension, table_name, record_no, min(pnum) AS pnum,
         count(*) FILTER (WHERE flag IS NULL OR isnan(flag)) AS blank,
         count(*) FILTER (WHERE NOT (flag IS NULL OR isnan(flag)) AND flag NOT IN (0, 1)) AS odd
  FROM cell_flags GROUP BY ALL
), keys AS (
  SELECT snapshot_date, dimension, table_name, pnum, count(*) AS n, sum(blank) AS blank, sum(odd) AS odd
  FROM recs GROUP BY ALL
), c AS (
  SELECT snapshot_date, dimension, table_name, sum(n) AS records,
         (SELECT count(DISTINCT variable) FROM cell_flags x WHERE x.snapshot_date = keys.snapshot_date
            AND x.dimension = keys.dimension AND x.table_name = keys.table_name) AS variables,
         sum(CASE WHEN pnum IS NULL THEN n ELSE 0 END) AS null_pnum_records,
         count(*) FILTER (WHERE n > 1) AS repeated_pnums, sum(blank) AS blank_flags, sum(odd) AS odd_flags
  FROM keys GROUP BY ALL
), allr AS (SELECT * FROM u UNION ALL SELECT * FROM c)
SELECT snapshot_date, dimension, table_name,
       CAST(records AS BIGINT) AS records, CAST(variables AS BIGINT) AS variables,
       CAST(null_pnum_records AS BIGINT) AS null_pnum_records, CAST(repeated_pnums AS BIGINT) AS repeated_pnums,
       CAST(blank_flags AS BIGINT) AS blank_flags, CAST(odd_flags AS BIGINT) AS odd_flags,
       dimension IN ('Completeness', 'Accuracy') AND repeated_pnums > 0 AS refused
FROM allr
