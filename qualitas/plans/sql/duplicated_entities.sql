SELECT snapshot_date, pnum, CAST(count(DISTINCT table_name) AS BIGINT) AS n_tables
FROM dup_flags WHERE pnum IS NOT NULL AND is_duplicate
GROUP BY snapshot_date, pnum
