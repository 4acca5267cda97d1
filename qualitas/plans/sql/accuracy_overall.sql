WITH f AS (SELECT * FROM cell_flags WHERE dimension = 'Accuracy'),
refused AS (
  SELECT DISTINCT snapshot_date FROM (
    SELECT snapshot_date, table_name, pnum, count(DISTINCT record_no) AS r FROM f GROUP BY ALL
  ) WHERE r > 1
),
ents AS (SELECT DISTINCT snapshot_date, pnum FROM f),
vars AS (SELECT DISTINCT snapshot_date, table_name, variable FROM f),
grid AS (
  SELECT e.snapshot_date, e.pnum, v.table_name, v.variable FROM ents e JOIN vars v USING (snapshot_date)
),
filled AS (
  SELECT g.snapshot_date, coalesce(CASE WHEN isnan(f.flag) THEN NULL ELSE f.flag END, 1.0) AS value
  FROM grid g LEFT JOIN f ON f.snapshot_date = g.snapshot_date AND f.table_name = g.table_name
   AND f.variable = g.variable AND f.pnum IS NOT DISTINCT FROM g.pnum
)
SELECT snapshot_date,
       CAST((SELECT count(*) FROM ents e WHERE e.snapshot_date = x.snapshot_date) AS BIGINT) AS n_entities,
       CAST((SELECT count(*) FROM vars v WHERE v.snapshot_date = x.snapshot_date) AS BIGINT) AS n_variables,
       sum(value) AS passed_cells, avg(value) * 100.0 AS score
FROM filled x
WHERE snapshot_date NOT IN (SELECT snapshot_date FROM refused)
GROUP BY snapshot_date
