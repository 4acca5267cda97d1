SELECT snapshot_date, table_name,
       coalesce(sum(CASE WHEN isnan(flag) THEN NULL ELSE flag END), 0.0) AS passed_cells,
       CAST(count(*) AS BIGINT) AS total_cells,
       coalesce(sum(CASE WHEN isnan(flag) THEN NULL ELSE flag END), 0.0) / count(*) * 100.0 AS score
FROM cell_flags WHERE dimension = 'Accuracy' GROUP BY snapshot_date, table_name
