SELECT snapshot_date, table_name, pnum, variable,
       CAST(min(CASE WHEN flag = 0 THEN 0 ELSE 1 END) AS INTEGER) AS lower,
       CAST(max(CASE WHEN flag = 0 THEN 0 ELSE 1 END) AS INTEGER) AS upper
FROM cell_flags WHERE dimension = 'Validity' AND pnum IS NOT NULL
GROUP BY snapshot_date, table_name, pnum, variable
