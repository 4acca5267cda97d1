WITH per_table AS (
  SELECT snapshot_date, table_name, count(DISTINCT pnum) AS n FROM dup_flags GROUP BY ALL
), m AS (SELECT snapshot_date, max(n) AS max_entities FROM per_table GROUP BY ALL),
u AS (SELECT snapshot_date, count(DISTINCT pnum) AS union_entities FROM dup_flags GROUP BY ALL),
d AS (SELECT snapshot_date, count(DISTINCT pnum) AS duplicated FROM dup_flags
      WHERE is_duplicate AND pnum IS NOT NULL GROUP BY ALL)
SELECT m.snapshot_date, CAST(max_entities AS BIGINT) AS max_entities,
       CAST(union_entities AS BIGINT) AS union_entities,
       CAST(coalesce(duplicated, 0) AS BIGINT) AS duplicated,
       (max_entities - coalesce(duplicated, 0)) / max_entities * 100.0 AS score_max,
       (union_entities - coalesce(duplicated, 0)) / union_entities * 100.0 AS score_union
FROM m JOIN u USING (snapshot_date) LEFT JOIN d USING (snapshot_date)
