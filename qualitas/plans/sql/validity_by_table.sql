WITH e AS (
  SELECT snapshot_date, table_name, pnum, variable,
         min(CASE WHEN flag = 0 THEN 0 ELSE 1 END) AS lower,
         max(CASE WHEN flag = 0 THEN 0 ELSE 1 END) AS upper
  FROM cell_flags WHERE dimension = 'Validity' AND pnum IS NOT NULL GROUP BY ALL
), sizes AS (
  SELECT snapshot_date, table_name, count(DISTINCT pnum) * count(DISTINCT variable) AS total_cells
  FROM cell_flags WHERE dimension = 'Validity' GROUP BY ALL
)
SELECT s.snapshot_date, s.table_name,
       CAST(coalesce(sum(lower), 0) AS BIGINT) AS passed_lower,
       CAST(coalesce(sum(upper), 0) AS BIGINT) AS passed_upper,
       CAST(any_value(s.total_cells) AS BIGINT) AS total_cells,
       sum(lower) / any_value(s.total_cells) * 100.0 AS score_lower,
       sum(upper) / any_value(s.total_cells) * 100.0 AS score_upper
FROM sizes s LEFT JOIN e USING (snapshot_date, table_name)
GROUP BY s.snapshot_date, s.table_name
