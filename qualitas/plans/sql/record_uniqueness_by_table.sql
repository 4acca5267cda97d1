SELECT snapshot_date, table_name,
       CAST(count(*) - count(*) FILTER (WHERE is_duplicate) AS BIGINT) AS unique_records,
       CAST(count(*) AS BIGINT) AS total_records,
       (count(*) - count(*) FILTER (WHERE is_duplicate)) / count(*) * 100.0 AS score
FROM dup_flags GROUP BY snapshot_date, table_name
