SELECT snapshot_date, table_name, pnum, CAST(count(*) AS BIGINT) AS duplicate_records
FROM dup_flags WHERE pnum IS NOT NULL AND is_duplicate
GROUP BY snapshot_date, table_name, pnum
