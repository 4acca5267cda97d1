WITH life AS (
  SELECT pnum,
    max(CASE WHEN regexp_full_match(birth_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(birth_date, '%Y-%m-%d') END) AS birth,
    min(CASE WHEN regexp_full_match(death_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(death_date, '%Y-%m-%d') END) AS death
  FROM patients WHERE pnum IS NOT NULL GROUP BY pnum
), d AS (
  SELECT pnum, CASE WHEN regexp_full_match(diagnosis_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(diagnosis_date, '%Y-%m-%d') END AS dd
  FROM diagnoses
), t AS (
  SELECT CASE WHEN regexp_full_match(start_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(start_date, '%Y-%m-%d') END AS s,
         CASE WHEN regexp_full_match(end_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(end_date, '%Y-%m-%d') END AS e
  FROM treatments
)
SELECT 'diagnosis_before_birth' AS rule,
       CAST((SELECT count(*) FROM d JOIN life USING (pnum) WHERE dd IS NOT NULL AND birth IS NOT NULL) AS BIGINT) AS checked_rows,
       CAST((SELECT count(*) FROM d JOIN life USING (pnum) WHERE dd < birth) AS BIGINT) AS violating_rows
UNION ALL
SELECT 'diagnosis_after_death',
       CAST((SELECT count(*) FROM d JOIN life USING (pnum) WHERE dd IS NOT NULL AND death IS NOT NULL) AS BIGINT),
       CAST((SELECT count(*) FROM d JOIN life USING (pnum) WHERE dd > death) AS BIGINT)
UNION ALL
SELECT 'treatment_end_before_start',
       CAST((SELECT count(*) FROM t WHERE s IS NOT NULL AND e IS NOT NULL) AS BIGINT),
       CAST((SELECT count(*) FROM t WHERE e < s) AS BIGINT)
