WITH l AS (
  SELECT l.*, CASE WHEN l.pnum IS NULL THEN 'no_pnum' WHEN l.pnum = 999999999 THEN 'placeholder'
                   WHEN l.pnum NOT IN (SELECT pnum FROM patients WHERE pnum IS NOT NULL) THEN 'unregistered' END AS reason
  FROM lab_results l
)
SELECT lab_site, reason, CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT result_id) AS BIGINT) AS distinct_results
FROM l WHERE reason IS NOT NULL GROUP BY lab_site, reason
