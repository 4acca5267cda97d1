WITH e AS (
  SELECT snapshot_date, table_name, pnum, count(*) FILTER (WHERE is_duplicate) AS d
  FROM dup_flags WHERE pnum IS NOT NULL GROUP BY ALL
), t AS (SELECT DISTINCT snapshot_date, table_name FROM dup_flags)
SELECT t.snapshot_date, t.table_name,
       CAST(coalesce(count_if(e.d = 0), 0) AS BIGINT) AS unique_entities,
       CAST(count(e.pnum) AS BIGINT) AS total_entities,
       CASE WHEN count(e.pnum) = 0 THEN NULL ELSE count_if(e.d = 0) / count(e.pnum) * 100.0 END AS score
FROM t LEFT JOIN e USING (snapshot_date, table_name)
GROUP BY t.snapshot_date, t.table_name
