WITH dates AS (SELECT snapshot_date, pnum FROM dup_flags UNION SELECT snapshot_date, pnum FROM cell_flags),
registered AS (SELECT DISTINCT pnum FROM patients WHERE pnum IS NOT NULL),
news AS (SELECT pnum, max(day) AS day FROM (
  SELECT pnum, CAST(updated_at AS DATE) AS day FROM patients UNION ALL SELECT pnum, CAST(received_at AS DATE) FROM lab_results) GROUP BY pnum),
s AS (
  SELECT snapshot_date, count(d.pnum) AS scored, count(r.pnum) AS still, count(*) FILTER (WHERE r.pnum IS NOT NULL AND n.day > snapshot_date) AS changed
  FROM dates d LEFT JOIN registered r ON d.pnum = r.pnum LEFT JOIN news n ON d.pnum = n.pnum GROUP BY snapshot_date
), total AS (SELECT count(*) AS n FROM registered)
SELECT snapshot_date, scored AS scored_patients, n AS registered_patients, n - still AS unscored_patients, scored - still AS removed_patients,
       changed AS changed_patients, CASE WHEN scored > 0 THEN changed / scored * 100.0 END AS stale_share
FROM s, total
