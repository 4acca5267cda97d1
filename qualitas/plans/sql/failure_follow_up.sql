WITH c AS (
  SELECT snapshot_date, dimension, table_name, variable, pnum,
         bool_or(CASE WHEN flag IS NULL OR isnan(flag) THEN dimension <> 'Validity' ELSE flag = 0 END) AS fails
  FROM cell_flags WHERE pnum IS NOT NULL GROUP BY ALL
), d AS (
  SELECT dimension, snapshot_date, lag(snapshot_date) OVER (PARTITION BY dimension ORDER BY snapshot_date) AS previous_date
  FROM (SELECT DISTINCT dimension, snapshot_date FROM cell_flags)
), now AS (SELECT c.*, d.previous_date FROM c JOIN d USING (dimension, snapshot_date) WHERE previous_date IS NOT NULL),
old AS (SELECT c.* EXCLUDE (snapshot_date), d.snapshot_date, d.previous_date FROM c JOIN d ON c.dimension = d.dimension AND c.snapshot_date = d.previous_date)
SELECT snapshot_date, previous_date, dimension, table_name, variable,
       count(*) FILTER (WHERE o.fails AND NOT n.fails) AS fixed, count(*) FILTER (WHERE o.fails AND n.fails) AS persisting,
       count(*) FILTER (WHERE o.fails AND n.fails IS NULL) AS departed, count(*) FILTER (WHERE NOT o.fails AND n.fails) AS broken,
       count(*) FILTER (WHERE o.fails IS NULL AND n.fails) AS arrived
FROM now n FULL JOIN old o USING (snapshot_date, previous_date, dimension, table_name, variable, pnum) GROUP BY ALL
