WITH f AS (SELECT * FROM cell_flags WHERE dimension = 'Completeness'),
refused AS (
  SELECT DISTINCT snapshot_date FROM (
    SELECT snapshot_date, table_name, pnum, count(DISTINCT record_no) AS r FROM f GROUP BY ALL
  ) WHERE r > 1
),
ents AS (SELECT snapshot_date, count(*) AS n FROM (SELECT DISTINCT snapshot_date, pnum FROM f) GROUP BY ALL),
vars AS (SELECT snapshot_date, count(*) AS v FROM (SELECT DISTINCT snapshot_date, table_name, variable FROM f) GROUP BY ALL),
sums AS (SELECT snapshot_date, coalesce(sum(CASE WHEN isnan(flag) THEN NULL ELSE flag END), 0.0) AS p FROM f GROUP BY ALL)
SELECT snapshot_date, CAST(n AS BIGINT) AS n_entities, CAST(v AS BIGINT) AS n_variables,
       p AS passed_cells, p / (n * v) * 100.0 AS score
FROM ents JOIN vars USING (snapshot_date) JOIN sums USING (snapshot_date)
WHERE snapshot_date NOT IN (SELECT snapshot_date FROM refused)
