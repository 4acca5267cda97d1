WITH k AS (
  SELECT snapshot_date, 'Uniqueness' AS dimension, table_name, pnum FROM dup_flags
  UNION ALL
  SELECT snapshot_date, dimension, table_name, pnum FROM cell_flags
), t AS (
  SELECT snapshot_date, dimension, table_name, count(DISTINCT pnum) AS table_entities FROM k GROUP BY ALL
), dm AS (
  SELECT snapshot_date, dimension, count(DISTINCT pnum) AS dimension_entities FROM k GROUP BY ALL
)
SELECT snapshot_date, dimension, table_name, CAST(table_entities AS BIGINT) AS table_entities,
       CAST(dimension_entities AS BIGINT) AS dimension_entities,
       CAST(dimension_entities - table_entities AS BIGINT) AS absent_entities,
       CASE WHEN dimension_entities = 0 THEN NULL ELSE table_entities / dimension_entities * 100.0 END AS coverage
FROM t JOIN dm USING (snapshot_date, dimension)
