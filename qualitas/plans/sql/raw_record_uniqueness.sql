WITH t AS (
  SELECT 'patients' AS table_name, (SELECT count(*) FROM (SELECT DISTINCT pnum FROM patients)) AS u, (SELECT count(*) FROM patients) AS n
  UNION ALL SELECT 'diagnoses', (SELECT count(*) FROM (SELECT DISTINCT pnum, diagnosis_no FROM diagnoses)), (SELECT count(*) FROM diagnoses)
  UNION ALL SELECT 'treatments', (SELECT count(*) FROM (SELECT DISTINCT pnum, line_no FROM treatments)), (SELECT count(*) FROM treatments)
  UNION ALL SELECT 'lab_results', (SELECT count(*) FROM (SELECT DISTINCT result_id FROM lab_results)), (SELECT count(*) FROM lab_results)
), allr AS (SELECT * FROM t UNION ALL SELECT NULL, sum(u), sum(n) FROM t)
SELECT table_name, CAST(u AS BIGINT) AS unique_records, CAST(n AS BIGINT) AS total_records, u / n * 100.0 AS score FROM allr
