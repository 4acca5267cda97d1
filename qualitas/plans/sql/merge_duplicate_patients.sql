WITH RECURSIVE keyed AS (
  SELECT DISTINCT pnum,
         regexp_replace(trim(lower(nfc_normalize(given_name))), '\s+', ' ', 'g') || chr(1) ||
         regexp_replace(trim(lower(nfc_normalize(family_name))), '\s+', ' ', 'g') || chr(1) || trim(birth_date) AS k
  FROM patients
  WHERE pnum IS NOT NULL AND trim(given_name) <> '' AND trim(family_name) <> '' AND trim(birth_date) <> ''
), edges AS (
  SELECT DISTINCT a.pnum AS src, b.pnum AS dst FROM keyed a JOIN keyed b USING (k)
), walk(src, dst) AS (
  SELECT src, dst FROM edges
  UNION
  SELECT w.src, e.dst FROM walk w JOIN edges e ON w.dst = e.src
), map AS (
  SELECT src AS pnum, min(dst) AS cluster_id, CAST(count(DISTINCT dst) AS BIGINT) AS cluster_size
  FROM walk GROUP BY src HAVING count(DISTINCT dst) >= 2
),
patients_merged AS (SELECT DISTINCT t.* REPLACE (coalesce(m.cluster_id, t.pnum) AS pnum) FROM patients t LEFT JOIN (SELECT pnum AS old, cluster_id FROM map) m ON t.pnum = m.old),
diagnoses_merged AS (SELECT DISTINCT t.* REPLACE (coalesce(m.cluster_id, t.pnum) AS pnum) FROM diagnoses t LEFT JOIN (SELECT pnum AS old, cluster_id FROM map) m ON t.pnum = m.old),
treatments_merged AS (SELECT DISTINCT t.* REPLACE (coalesce(m.cluster_id, t.pnum) AS pnum) FROM treatments t LEFT JOIN (SELECT pnum AS old, cluster_id FROM map) m ON t.pnum = m.old),
lab_results_merged AS (SELECT DISTINCT t.* REPLACE (coalesce(m.cluster_id, t.pnum) AS pnum) FROM lab_results t LEFT JOIN (SELECT pnum AS old, cluster_id FROM map) m ON t.pnum = m.old)
SELECT 'patients' AS table_name, (SELECT count(*) FROM patients) AS rows,
       (SELECT count(*) FROM patients JOIN map USING (pnum) WHERE pnum <> cluster_id) AS rekeyed_rows,
       (SELECT count(*) FROM patients_merged) AS merged_rows, (SELECT count(DISTINCT pnum) FROM patients) AS patients_before,
       (SELECT count(DISTINCT pnum) FROM patients_merged) AS patients_after,
       (SELECT count(*) FROM (SELECT 1 FROM patients_merged GROUP BY pnum HAVING count(*) > 1)) AS clashing_identifiers
UNION ALL SELECT 'diagnoses' AS table_name, (SELECT count(*) FROM diagnoses) AS rows,
       (SELECT count(*) FROM diagnoses JOIN map USING (pnum) WHERE pnum <> cluster_id) AS rekeyed_rows,
       (SELECT count(*) FROM diagnoses_merged) AS merged_rows, (SELECT count(DISTINCT pnum) FROM diagnoses) AS patients_before,
       (SELECT count(DISTINCT pnum) FROM diagnoses_merged) AS patients_after,
       (SELECT count(*) FROM (SELECT 1 FROM diagnoses_merged GROUP BY diagnosis_no, pnum HAVING count(*) > 1)) AS clashing_identifiers
UNION ALL SELECT 'treatments' AS table_name, (SELECT count(*) FROM treatments) AS rows,
       (SELECT count(*) FROM treatments JOIN map USING (pnum) WHERE pnum <> cluster_id) AS rekeyed_rows,
       (SELECT count(*) FROM treatments_merged) AS merged_rows, (SELECT count(DISTINCT pnum) FROM treatments) AS patients_before,
       (SELECT count(DISTINCT pnum) FROM treatments_merged) AS patients_after,
       (SELECT count(*) FROM (SELECT 1 FROM treatments_merged GROUP BY line_no, pnum HAVING count(*) > 1)) AS clashing_identifiers
UNION ALL SELECT 'lab_results' AS table_name, (SELECT count(*) FROM lab_results) AS rows,
       (SELECT count(*) FROM lab_results JOIN map USING (pnum) WHERE pnum <> cluster_id) AS rekeyed_rows,
       (SELECT count(*) FROM lab_results_merged) AS merged_rows, (SELECT count(DISTINCT pnum) FROM lab_results) AS patients_before,
       (SELECT count(DISTINCT pnum) FROM lab_results_merged) AS patients_after,
       (SELECT count(*) FROM (SELECT 1 FROM lab_results_merged GROUP BY result_id HAVING count(*) > 1)) AS clashing_identifiers
