WITH e AS (
  SELECT snapshot_date, table_name, pnum, variable,
         min(CASE WHEN flag = 0 THEN 0 ELSE 1 END) AS lower,
         max(CASE WHEN flag = 0 THEN 0 ELSE 1 END) AS upper
  FROM cell_flags WHERE dimension = 'Validity' AND pnum IS NOT NULL GROUP BY ALL
), ents AS (SELECT DISTINCT snapshot_date, pnum FROM e),
vars AS (SELECT DISTINCT snapshot_date, table_name, variable FROM e),
grid AS (
  SELECT g.snapshot_date, coalesce(e.lower, 1) AS lower, coalesce(e.upper, 1) AS upper
  FROM (SELECT * FROM ents JOIN vars USING (snapshot_date)) g
  LEFT JOIN e USING (snapshot_date, pnum, table_name, variable)
)
SELECT snapshot_date,
       CAST((SELECT count(*) FROM ents x WHERE x.snapshot_date = grid.snapshot_date) AS BIGINT) AS n_entities,
       CAST((SELECT count(*) FROM vars x WHERE x.snapshot_date = grid.snapshot_date) AS BIGINT) AS n_variables,
       CAST(sum(lower) AS BIGINT) AS passed_lower, CAST(sum(upper) AS BIGINT) AS passed_upper,
       sum(lower) / count(*) * 100.0 AS score_lower, sum(upper) / count(*) * 100.0 AS score_upper
FROM grid GROUP BY snapshot_date
