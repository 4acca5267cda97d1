WITH patients_rows AS MATERIALIZED (
  SELECT row_number() OVER () AS rid, *,
         row_number() OVER (PARTITION BY pnum ORDER BY site_code NULLS FIRST, given_name NULLS FIRST, family_name NULLS FIRST,
           sex NULLS FIRST, birth_date NULLS FIRST, death_date NULLS FIRST, postcode NULLS FIRST, email NULLS FIRST,
           consent_status NULLS FIRST, enrolled_at NULLS FIRST, updated_at NULLS FIRST, notes NULLS FIRST) > 1 AS dup
  FROM patients
), diagnoses_rows AS MATERIALIZED (
  SELECT row_number() OVER () AS rid, *,
         row_number() OVER (PARTITION BY pnum, diagnosis_no ORDER BY diagnosis_date NULLS FIRST, icd10_code NULLS FIRST,
           primary_site NULLS FIRST, stage NULLS FIRST, histology NULLS FIRST, grade NULLS FIRST,
           age_at_diagnosis NULLS FIRST, report_url NULLS FIRST) > 1 AS dup
  FROM diagnoses
), treatments_rows AS MATERIALIZED (
  SELECT row_number() OVER () AS rid, *,
         row_number() OVER (PARTITION BY pnum, line_no ORDER BY regimen NULLS FIRST, drug_codes NULLS FIRST,
           start_date NULLS FIRST, end_date NULLS FIRST, cycles NULLS FIRST, dose_mg NULLS FIRST, response NULLS FIRST,
           on_trial NULLS FIRST) > 1 AS dup
  FROM treatments
), lab_results_rows AS MATERIALIZED (
  SELECT row_number() OVER () AS rid, *,
         row_number() OVER (PARTITION BY result_id ORDER BY pnum NULLS FIRST, test_code NULLS FIRST, value_text NULLS FIRST,
           unit NULLS FIRST, ref_low NULLS FIRST, ref_high NULLS FIRST, collected_at NULLS FIRST, received_at NULLS FIRST,
           lab_site NULLS FIRST, result_status NULLS FIRST, comment NULLS FIRST) > 1 AS dup
  FROM lab_results
), dups AS (
  SELECT 'patients' AS table_name, rid, dup FROM patients_rows
  UNION ALL SELECT 'diagnoses', rid, dup FROM diagnoses_rows
  UNION ALL SELECT 'treatments', rid, dup FROM treatments_rows
  UNION ALL SELECT 'lab_results', rid, dup FROM lab_results_rows
), dict AS (
  SELECT table_name, variable, any_value(required) AS required, any_value(data_type) AS data_type,
         any_value(allowed_values) AS allowed_values, any_value(min_value) AS min_value,
         any_value(max_value) AS max_value, any_value(is_identifier) AS is_identifier
  FROM data_dictionary GROUP BY table_name, variable
), cells AS (
  SELECT 'patients' AS t, rid, 'pnum' AS v, 'int' AS k, pnum, CAST(pnum AS VARCHAR) AS s, CAST(pnum AS DOUBLE) AS d, CAST(NULL AS DATE) AS dt FROM patients_rows
  UNION ALL
  SELECT 'patients' AS t, rid, 'site_code' AS v, 'str' AS k, pnum, site_code AS s, CAST(NULL AS DOUBLE) AS d, CAST(NULL AS DATE) AS dt FROM patients_rows
  UNION ALL
  SELECT 'patients' AS t, rid, 'given_name' AS v, 'str' AS k, pnum, given_name AS s, CAST(NULL AS DOUBLE) AS d, CAST(NULL AS DATE) AS dt FROM patients_rows
  UNION ALL
  SELECT 'patients' AS t, rid, 'family_name' AS v, 'str' AS k, pnum, family_name AS s, CAST(NULL AS DOUBLE) AS d, CAST(NULL AS DATE) AS dt FROM patients_rows
  UNION ALL
  SELECT 'patients' AS t, rid, 'sex' AS v, 'str' AS k, pnum, sex AS s, CAST(NULL AS DOUBLE) AS d, CAST(NULL AS DATE) AS dt FROM patients_rows
  UNION ALL
  SELECT 'patients' AS t, rid, 'birth_date' AS v, 'str' AS k, pnum, birth_date AS s, CAST(NULL AS DOUBLE) AS d, CAST(NULL AS DATE) AS dt FROM patients_rows
  UNION ALL
  SELECT 'patients' AS t, rid, 'death_date' AS v, 'str' AS k, pnum, death_date AS s, CAST(NULL AS DOUBLE) AS d, CAST(NULL AS DATE) AS dt FROM patients_rows
  UNION ALL
  SELECT 'patients' AS t, rid, 'postcode' AS v, 'str' AS k, pnum, postcode AS s, CAST(NULL AS DOUBLE) AS d, CAST(NULL AS DATE) AS dt FROM patients_rows
  UNION ALL
  SELECT 'patients' AS t, rid, 'email' AS v, 'str' AS k, pnum, email AS s, CAST(NULL AS DOUBLE) AS d, CAST(NULL AS DATE) AS dt FROM patients_rows
  UNION ALL
  SELECT 'patients' AS t, rid, 'consent_status' AS v, 'str' AS k, pnum, consent_status AS s, CAST(NULL AS DOUBLE) AS d, CAST(NULL AS DATE) AS dt FROM patients_rows
  UNION ALL
  SELECT 'patients' AS t, rid, 'enrolled_at' AS v, 'ts' AS k, pnum, CAST(enrolled_at AS VARCHAR) AS s, CAST(NULL AS DOUBLE) AS d, CAST(enrolled_at AS DATE) AS dt FROM patients_rows
  UNION ALL
  SELECT 'patients' AS t, rid, 'updated_at' AS v, 'ts' AS k, pnum, CAST(updated_at AS VARCHAR) AS s, CAST(NULL AS DOUBLE) AS d, CAST(updated_at AS DATE) AS dt FROM patients_rows
  UNION ALL
  SELECT 'patients' AS t, rid, 'notes' AS v, 'str' AS k, pnum, notes AS s, CAST(NULL AS DOUBLE) AS d, CAST(NULL AS DATE) AS dt FROM patients_rows
  UNION ALL
  SELECT 'diagnoses' AS t, rid, 'pnum' AS v, 'int' AS k, pnum, CAST(pnum AS VARCHAR) AS s, CAST(pnum AS DOUBLE) AS d, CAST(NULL AS DATE) AS dt FROM diagnoses_rows
  UNION ALL
  SELECT 'diagnoses' AS t, rid, 'diagnosis_no' AS v, 'int' AS k, pnum, CAST(diagnosis_no AS VARCHAR) AS s, CAST(diagnosis_no AS DOUBLE) AS d, CAST(NULL AS DATE) AS dt FROM diagnoses_rows
  UNION ALL
  SELECT 'diagnoses' AS t, rid, 'diagnosis_date' AS v, 'str' AS k, pnum, diagnosis_date AS s, CAST(NULL AS DOUBLE) AS d, CAST(NULL AS DATE) AS dt FROM diagnoses_rows
  UNION ALL
  SELECT 'diagnoses' AS t, rid, 'icd10_code' AS v, 'str' AS k, pnum, icd10_code AS s, CAST(NULL AS DOUBLE) AS d, CAST(NULL AS DATE) AS dt FROM diagnoses_rows
  UNION ALL
  SELECT 'diagnoses' AS t, rid, 'primary_site' AS v, 'str' AS k, pnum, primary_site AS s, CAST(NULL AS DOUBLE) AS d, CAST(NULL AS DATE) AS dt FROM diagnoses_rows
  UNION ALL
  SELECT 'diagnoses' AS t, rid, 'stage' AS v, 'str' AS k, pnum, stage AS s, CAST(NULL AS DOUBLE) AS d, CAST(NULL AS DATE) AS dt FROM diagnoses_rows
  UNION ALL
  SELECT 'diagnoses' AS t, rid, 'histology' AS v, 'str' AS k, pnum, histology AS s, CAST(NULL AS DOUBLE) AS d, CAST(NULL AS DATE) AS dt FROM diagnoses_rows
  UNION ALL
  SELECT 'diagnoses' AS t, rid, 'grade' AS v, 'str' AS k, pnum, grade AS s, CAST(NULL AS DOUBLE) AS d, CAST(NULL AS DATE) AS dt FROM diagnoses_rows
  UNION ALL
  SELECT 'diagnoses' AS t, rid, 'age_at_diagnosis' AS v, 'str' AS k, pnum, age_at_diagnosis AS s, CAST(NULL AS DOUBLE) AS d, CAST(NULL AS DATE) AS dt FROM diagnoses_rows
  UNION ALL
  SELECT 'diagnoses' AS t, rid, 'report_url' AS v, 'str' AS k, pnum, report_url AS s, CAST(NULL AS DOUBLE) AS d, CAST(NULL AS DATE) AS dt FROM diagnoses_rows
  UNION ALL
  SELECT 'treatments' AS t, rid, 'pnum' AS v, 'int' AS k, pnum, CAST(pnum AS VARCHAR) AS s, CAST(pnum AS DOUBLE) AS d, CAST(NULL AS DATE) AS dt FROM treatments_rows
  UNION ALL
  SELECT 'treatments' AS t, rid, 'line_no' AS v, 'int' AS k, pnum, CAST(line_no AS VARCHAR) AS s, CAST(line_no AS DOUBLE) AS d, CAST(NULL AS DATE) AS dt FROM treatments_rows
  UNION ALL
  SELECT 'treatments' AS t, rid, 'regimen' AS v, 'str' AS k, pnum, regimen AS s, CAST(NULL AS DOUBLE) AS d, CAST(NULL AS DATE) AS dt FROM treatments_rows
  UNION ALL
  SELECT 'treatments' AS t, rid, 'drug_codes' AS v, 'arr' AS k, pnum, CAST(drug_codes AS VARCHAR) AS s, CAST(NULL AS DOUBLE) AS d, CAST(NULL AS DATE) AS dt FROM treatments_rows
  UNION ALL
  SELECT 'treatments' AS t, rid, 'start_date' AS v, 'str' AS k, pnum, start_date AS s, CAST(NULL AS DOUBLE) AS d, CAST(NULL AS DATE) AS dt FROM treatments_rows
  UNION ALL
  SELECT 'treatments' AS t, rid, 'end_date' AS v, 'str' AS k, pnum, end_date AS s, CAST(NULL AS DOUBLE) AS d, CAST(NULL AS DATE) AS dt FROM treatments_rows
  UNION ALL
  SELECT 'treatments' AS t, rid, 'cycles' AS v, 'str' AS k, pnum, cycles AS s, CAST(NULL AS DOUBLE) AS d, CAST(NULL AS DATE) AS dt FROM treatments_rows
  UNION ALL
  SELECT 'treatments' AS t, rid, 'dose_mg' AS v, 'dbl' AS k, pnum, CAST(dose_mg AS VARCHAR) AS s, CAST(dose_mg AS DOUBLE) AS d, CAST(NULL AS DATE) AS dt FROM treatments_rows
  UNION ALL
  SELECT 'treatments' AS t, rid, 'response' AS v, 'str' AS k, pnum, response AS s, CAST(NULL AS DOUBLE) AS d, CAST(NULL AS DATE) AS dt FROM treatments_rows
  UNION ALL
  SELECT 'treatments' AS t, rid, 'on_trial' AS v, 'str' AS k, pnum, on_trial AS s, CAST(NULL AS DOUBLE) AS d, CAST(NULL AS DATE) AS dt FROM treatments_rows
  UNION ALL
  SELECT 'lab_results' AS t, rid, 'result_id' AS v, 'int' AS k, pnum, CAST(result_id AS VARCHAR) AS s, CAST(result_id AS DOUBLE) AS d, CAST(NULL AS DATE) AS dt FROM lab_results_rows
  UNION ALL
  SELECT 'lab_results' AS t, rid, 'pnum' AS v, 'int' AS k, pnum, CAST(pnum AS VARCHAR) AS s, CAST(pnum AS DOUBLE) AS d, CAST(NULL AS DATE) AS dt FROM lab_results_rows
  UNION ALL
  SELECT 'lab_results' AS t, rid, 'test_code' AS v, 'str' AS k, pnum, test_code AS s, CAST(NULL AS DOUBLE) AS d, CAST(NULL AS DATE) AS dt FROM lab_results_rows
  UNION ALL
  SELECT 'lab_results' AS t, rid, 'value_text' AS v, 'str' AS k, pnum, value_text AS s, CAST(NULL AS DOUBLE) AS d, CAST(NULL AS DATE) AS dt FROM lab_results_rows
  UNION ALL
  SELECT 'lab_results' AS t, rid, 'unit' AS v, 'str' AS k, pnum, unit AS s, CAST(NULL AS DOUBLE) AS d, CAST(NULL AS DATE) AS dt FROM lab_results_rows
  UNION ALL
  SELECT 'lab_results' AS t, rid, 'ref_low' AS v, 'dbl' AS k, pnum, CAST(ref_low AS VARCHAR) AS s, CAST(ref_low AS DOUBLE) AS d, CAST(NULL AS DATE) AS dt FROM lab_results_rows
  UNION ALL
  SELECT 'lab_results' AS t, rid, 'ref_high' AS v, 'dbl' AS k, pnum, CAST(ref_high AS VARCHAR) AS s, CAST(ref_high AS DOUBLE) AS d, CAST(NULL AS DATE) AS dt FROM lab_results_rows
  UNION ALL
  SELECT 'lab_results' AS t, rid, 'collected_at' AS v, 'ts' AS k, pnum, CAST(collected_at AS VARCHAR) AS s, CAST(NULL AS DOUBLE) AS d, CAST(collected_at AS DATE) AS dt FROM lab_results_rows
  UNION ALL
  SELECT 'lab_results' AS t, rid, 'received_at' AS v, 'ts' AS k, pnum, CAST(received_at AS VARCHAR) AS s, CAST(NULL AS DOUBLE) AS d, CAST(received_at AS DATE) AS dt FROM lab_results_rows
  UNION ALL
  SELECT 'lab_results' AS t, rid, 'lab_site' AS v, 'str' AS k, pnum, lab_site AS s, CAST(NULL AS DOUBLE) AS d, CAST(NULL AS DATE) AS dt FROM lab_results_rows
  UNION ALL
  SELECT 'lab_results' AS t, rid, 'result_status' AS v, 'str' AS k, pnum, result_status AS s, CAST(NULL AS DOUBLE) AS d, CAST(NULL AS DATE) AS dt FROM lab_results_rows
  UNION ALL
  SELECT 'lab_results' AS t, rid, 'comment' AS v, 'str' AS k, pnum, comment AS s, CAST(NULL AS DOUBLE) AS d, CAST(NULL AS DATE) AS dt FROM lab_results_rows
), checked AS (
  SELECT c.t AS table_name, c.rid, c.v AS variable, c.pnum, r.required, r.data_type,
         (c.s IS NULL OR (c.k = 'str' AND regexp_full_match(c.s, '[ \t\r\n]*')) OR (c.k = 'dbl' AND isnan(c.d))) AS missing,
         c.k, c.s, c.d, c.dt, r.allowed_values, r.min_value, r.max_value
  FROM cells c JOIN dict r ON r.table_name = c.t AND r.variable = c.v
), flagged AS (
  SELECT *,
    NOT missing AS populated_ok,
    CASE WHEN data_type IS NULL OR data_type = 'dropdown' THEN NULL
         WHEN data_type = 'string' THEN TRUE
         WHEN data_type = 'numeric' AND k IN ('int', 'dbl') THEN TRUE
         WHEN data_type = 'date' AND k = 'ts' THEN TRUE
         WHEN missing THEN TRUE
         WHEN data_type = 'numeric' THEN regexp_full_match(s, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?')
         WHEN data_type = 'date' THEN regexp_full_match(s, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(s, '%Y-%m-%d') IS NOT NULL
         WHEN data_type = 'link' THEN regexp_full_match(s, 'https?://[^\s/?#]+([/?#]\S*)?')
         WHEN data_type = 'boolean' THEN lower(s) IN ('true', 'false', 'yes', 'no', '1', '0')
    END AS type_ok,
    CASE WHEN data_type = 'dropdown' THEN missing OR coalesce(list_contains(allowed_values, s), FALSE) END AS dropdown_ok,
    CASE WHEN min_value IS NULL AND max_value IS NULL THEN NULL
         WHEN k = 'ts' THEN dt IS NULL OR ((min_value IS NULL OR dt >= CAST(min_value AS DATE)) AND (max_value IS NULL OR dt <= CAST(max_value AS DATE)))
         WHEN k IN ('int', 'dbl') THEN d IS NULL OR isnan(d) OR ((min_value IS NULL OR d >= CAST(min_value AS DOUBLE)) AND (max_value IS NULL OR d <= CAST(max_value AS DOUBLE)))
         WHEN data_type = 'date' THEN NOT (regexp_full_match(coalesce(s, ''), '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(s, '%Y-%m-%d') IS NOT NULL)
              OR ((min_value IS NULL OR TRY_CAST(s AS DATE) >= CAST(min_value AS DATE)) AND (max_value IS NULL OR TRY_CAST(s AS DATE) <= CAST(max_value AS DATE)))
         ELSE NOT regexp_full_match(coalesce(s, ''), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?')
              OR ((min_value IS NULL OR TRY_CAST(s AS DOUBLE) >= CAST(min_value AS DOUBLE)) AND (max_value IS NULL OR TRY_CAST(s AS DOUBLE) <= CAST(max_value AS DOUBLE)))
    END AS range_ok
  FROM checked
), fails AS (
  SELECT table_name, rid,
         count(*) FILTER (WHERE required AND NOT populated_ok) + count(*) FILTER (WHERE type_ok = FALSE)
         + count(*) FILTER (WHERE dropdown_ok = FALSE) + count(*) FILTER (WHERE range_ok = FALSE) AS nfail
  FROM flagged GROUP BY ALL
), per_row AS (
  SELECT d.table_name, d.rid, coalesce(f.nfail, 0) AS nfail, d.dup FROM dups d LEFT JOIN fails f USING (table_name, rid)
)
SELECT table_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE NOT (nfail > 0 OR dup)) AS BIGINT) AS clean_rows,
       CAST(count(*) FILTER (WHERE nfail > 0 OR dup) AS BIGINT) AS quarantined_rows,
       CAST(sum(CASE WHEN nfail > 0 OR dup THEN nfail ELSE 0 END) AS BIGINT) AS failed_cells
FROM per_row GROUP BY table_name
