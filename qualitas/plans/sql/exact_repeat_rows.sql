WITH t AS (
  SELECT 'patients' AS table_name, n FROM (SELECT *, count(*) AS n FROM patients GROUP BY ALL)
  UNION ALL SELECT 'diagnoses', n FROM (SELECT *, count(*) AS n FROM diagnoses GROUP BY ALL)
  UNION ALL SELECT 'treatments', n FROM (SELECT *, count(*) AS n FROM treatments GROUP BY ALL)
  UNION ALL SELECT 'lab_results', n FROM (SELECT *, count(*) AS n FROM lab_results GROUP BY ALL)
)
SELECT table_name, CAST(sum(n) AS BIGINT) AS rows, CAST(count(*) AS BIGINT) AS distinct_rows,
       CAST(sum(n) - count(*) AS BIGINT) AS repeated_rows, CAST(max(n) AS BIGINT) AS most_copies
FROM t GROUP BY table_name
