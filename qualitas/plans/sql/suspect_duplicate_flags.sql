WITH e AS (
  SELECT snapshot_date, table_name, pnum, count(*) AS n, count(*) FILTER (WHERE is_duplicate) AS d
  FROM dup_flags WHERE pnum IS NOT NULL GROUP BY ALL
), s AS (
  SELECT snapshot_date, table_name,
         sum(CASE WHEN n = 1 THEN d ELSE 0 END) AS suspect_records,
         count_if(n >= 2 AND d = n) AS all_flagged_entities
  FROM e GROUP BY ALL
), nf AS (
  SELECT snapshot_date, table_name, count(*) FILTER (WHERE is_duplicate IS NULL) AS null_flags FROM dup_flags GROUP BY ALL
)
SELECT nf.snapshot_date, nf.table_name,
       CAST(coalesce(suspect_records, 0) AS BIGINT) AS suspect_records,
       CAST(coalesce(all_flagged_entities, 0) AS BIGINT) AS all_flagged_entities,
       CAST(null_flags AS BIGINT) AS null_flags
FROM nf LEFT JOIN s USING (snapshot_date, table_name)
