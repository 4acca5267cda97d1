WITH recs AS (
  SELECT snapshot_date, dimension, table_name, count(DISTINCT record_no) AS n_records
  FROM cell_flags GROUP BY ALL
)
SELECT DISTINCT c.snapshot_date, c.dimension, c.table_name, c.variable, CAST(r.n_records AS BIGINT) AS n_records
FROM cell_flags c JOIN recs r USING (snapshot_date, dimension, table_name)
