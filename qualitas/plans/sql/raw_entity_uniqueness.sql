WITH flagged AS (
  SELECT 'patients' AS table_name, pnum, row_number() OVER (PARTITION BY pnum) > 1 AS dup FROM patients
  UNION ALL
  SELECT 'diagnoses', pnum, row_number() OVER (PARTITION BY pnum, diagnosis_no) > 1 FROM diagnoses
  UNION ALL
  SELECT 'treatments', pnum, row_number() OVER (PARTITION BY pnum, line_no) > 1 FROM treatments
  UNION ALL
  SELECT 'lab_results', pnum, row_number() OVER (PARTITION BY result_id
      ORDER BY pnum NULLS FIRST, test_code NULLS FIRST, value_text NULLS FIRST, unit NULLS FIRST,
               ref_low NULLS FIRST, ref_high NULLS FIRST, collected_at NULLS FIRST, received_at NULLS FIRST,
               lab_site NULLS FIRST, result_status NULLS FIRST, comment NULLS FIRST) > 1
  FROM lab_results
), per AS (
  SELECT table_name, pnum, bool_or(dup) AS dup FROM flagged WHERE pnum IS NOT NULL GROUP BY ALL
), t AS (
  SELECT table_name, count(*) FILTER (WHERE NOT dup) AS u, count(*) AS n FROM per GROUP BY table_name
), o AS (
  SELECT NULL AS table_name, max(n) - (SELECT count(DISTINCT pnum) FROM per WHERE dup) AS u, max(n) AS n FROM t
)
SELECT table_name, CAST(u AS BIGINT) AS unique_entities, CAST(n AS BIGINT) AS total_entities, u / n * 100.0 AS score
FROM (SELECT * FROM t UNION ALL SELECT * FROM o)
