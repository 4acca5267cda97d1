WITH dict AS (
  SELECT table_name, variable, any_value(required) AS required, any_value(data_type) AS data_type,
         any_value(allowed_values) AS allowed_values, any_value(min_value) AS min_value,
         any_value(max_value) AS max_value, any_value(is_identifier) AS is_identifier
  FROM data_dictionary GROUP BY table_name, variable
), cells AS (
  SELECT 'patients' AS t, 'pnum' AS v, 'int' AS k, pnum, CAST(pnum AS VARCHAR) AS s, CAST(pnum AS DOUBLE) AS d, CAST(NULL AS DATE) AS dt FROM patients
  UNION ALL
  SELECT 'patients' AS t, 'site_code' AS v, 'str' AS k, pnum, site_code AS s, CAST(NULL AS DOUBLE) AS d, CAST(NULL AS DATE) AS dt FROM patients
  UNION ALL
  SELECT 'patients' AS t, 'given_name' AS v, 'str' AS k, pnum, given_name AS s, CAST(NULL AS DOUBLE) AS d, CAST(NULL AS DATE) AS dt FROM patients
  UNION ALL
  SELECT 'patients' AS t, 'family_name' AS v, 'str' AS k, pnum, family_name AS s, CAST(NULL AS DOUBLE) AS d, CAST(NULL AS DATE) AS dt FROM patients
  UNION ALL
  SELECT 'patients' AS t, 'sex' AS v, 'str' AS k, pnum, sex AS s, CAST(NULL AS DOUBLE) AS d, CAST(NULL AS DATE) AS dt FROM patients
  UNION ALL
  SELECT 'patients' AS t, 'birth_date' AS v, 'str' AS k, pnum, birth_date AS s, CAST(NULL AS DOUBLE) AS d, CAST(NULL AS DATE) AS dt FROM patients
  UNION ALL
  SELECT 'patients' AS t, 'death_date' AS v, 'str' AS k, pnum, death_date AS s, CAST(NULL AS DOUBLE) AS d, CAST(NULL AS DATE) AS dt FROM patients
  UNION ALL
  SELECT 'patients' AS t, 'postcode' AS v, 'str' AS k, pnum, postcode AS s, CAST(NULL AS DOUBLE) AS d, CAST(NULL AS DATE) AS dt FROM patients
  UNION ALL
  SELECT 'patients' AS t, 'email' AS v, 'str' AS k, pnum, email AS s, CAST(NULL AS DOUBLE) AS d, CAST(NULL AS DATE) AS dt FROM patients
  UNION ALL
  SELECT 'patients' AS t, 'consent_status' AS v, 'str' AS k, pnum, consent_status AS s, CAST(NULL AS DOUBLE) AS d, CAST(NULL AS DATE) AS dt FROM patients
  UNION ALL
  SELECT 'patients' AS t, 'enrolled_at' AS v, 'ts' AS k, pnum, CAST(enrolled_at AS VARCHAR) AS s, CAST(NULL AS DOUBLE) AS d, CAST(enrolled_at AS DATE) AS dt FROM patients
  UNION ALL
  SELECT 'patients' AS t, 'updated_at' AS v, 'ts' AS k, pnum, CAST(updated_at AS VARCHAR) AS s, CAST(NULL AS DOUBLE) AS d, CAST(updated_at AS DATE) AS dt FROM patients
  UNION ALL
  SELECT 'patients' AS t, 'notes' AS v, 'str' AS k, pnum, notes AS s, CAST(NULL AS DOUBLE) AS d, CAST(NULL AS DATE) AS dt FROM patients
  UNION ALL
  SELECT 'diagnoses' AS t, 'pnum' AS v, 'int' AS k, pnum, CAST(pnum AS VARCHAR) AS s, CAST(pnum AS DOUBLE) AS d, CAST(NULL AS DATE) AS dt FROM diagnoses
  UNION ALL
  SELECT 'diagnoses' AS t, 'diagnosis_no' AS v, 'int' AS k, pnum, CAST(diagnosis_no AS VARCHAR) AS s, CAST(diagnosis_no AS DOUBLE) AS d, CAST(NULL AS DATE) AS dt FROM diagnoses
  UNION ALL
  SELECT 'diagnoses' AS t, 'diagnosis_date' AS v, 'str' AS k, pnum, diagnosis_date AS s, CAST(NULL AS DOUBLE) AS d, CAST(NULL AS DATE) AS dt FROM diagnoses
  UNION ALL
  SELECT 'diagnoses' AS t, 'icd10_code' AS v, 'str' AS k, pnum, icd10_code AS s, CAST(NULL AS DOUBLE) AS d, CAST(NULL AS DATE) AS dt FROM diagnoses
  UNION ALL
  SELECT 'diagnoses' AS t, 'primary_site' AS v, 'str' AS k, pnum, primary_site AS s, CAST(NULL AS DOUBLE) AS d, CAST(NULL AS DATE) AS dt FROM diagnoses
  UNION ALL
  SELECT 'diagnoses' AS t, 'stage' AS v, 'str' AS k, pnum, stage AS s, CAST(NULL AS DOUBLE) AS d, CAST(NULL AS DATE) AS dt FROM diagnoses
  UNION ALL
  SELECT 'diagnoses' AS t, 'histology' AS v, 'str' AS k, pnum, histology AS s, CAST(NULL AS DOUBLE) AS d, CAST(NULL AS DATE) AS dt FROM diagnoses
  UNION ALL
  SELECT 'diagnoses' AS t, 'grade' AS v, 'str' AS k, pnum, grade AS s, CAST(NULL AS DOUBLE) AS d, CAST(NULL AS DATE) AS dt FROM diagnoses
  UNION ALL
  SELECT 'diagnoses' AS t, 'age_at_diagnosis' AS v, 'str' AS k, pnum, age_at_diagnosis AS s, CAST(NULL AS DOUBLE) AS d, CAST(NULL AS DATE) AS dt FROM diagnoses
  UNION ALL
  SELECT 'diagnoses' AS t, 'report_url' AS v, 'str' AS k, pnum, report_url AS s, CAST(NULL AS DOUBLE) AS d, CAST(NULL AS DATE) AS dt FROM diagnoses
  UNION ALL
  SELECT 'treatments' AS t, 'pnum' AS v, 'int' AS k, pnum, CAST(pnum AS VARCHAR) AS s, CAST(pnum AS DOUBLE) AS d, CAST(NULL AS DATE) AS dt FROM treatments
  UNION ALL
  SELECT 'treatments' AS t, 'line_no' AS v, 'int' AS k, pnum, CAST(line_no AS VARCHAR) AS s, CAST(line_no AS DOUBLE) AS d, CAST(NULL AS DATE) AS dt FROM treatments
  UNION ALL
  SELECT 'treatments' AS t, 'regimen' AS v, 'str' AS k, pnum, regimen AS s, CAST(NULL AS DOUBLE) AS d, CAST(NULL AS DATE) AS dt FROM treatments
  UNION ALL
  SELECT 'treatments' AS t, 'drug_codes' AS v, 'arr' AS k, pnum, CAST(drug_codes AS VARCHAR) AS s, CAST(NULL AS DOUBLE) AS d, CAST(NULL AS DATE) AS dt FROM treatments
  UNION ALL
  SELECT 'treatments' AS t, 'start_date' AS v, 'str' AS k, pnum, start_date AS s, CAST(NULL AS DOUBLE) AS d, CAST(NULL AS DATE) AS dt FROM treatments
  UNION ALL
  SELECT 'treatments' AS t, 'end_date' AS v, 'str' AS k, pnum, end_date AS s, CAST(NULL AS DOUBLE) AS d, CAST(NULL AS DATE) AS dt FROM treatments
  UNION ALL
  SELECT 'treatments' AS t, 'cycles' AS v, 'str' AS k, pnum, cycles AS s, CAST(NULL AS DOUBLE) AS d, CAST(NULL AS DATE) AS dt FROM treatments
  UNION ALL
  SELECT 'treatments' AS t, 'dose_mg' AS v, 'dbl' AS k, pnum, CAST(dose_mg AS VARCHAR) AS s, CAST(dose_mg AS DOUBLE) AS d, CAST(NULL AS DATE) AS dt FROM treatments
  UNION ALL
  SELECT 'treatments' AS t, 'response' AS v, 'str' AS k, pnum, response AS s, CAST(NULL AS DOUBLE) AS d, CAST(NULL AS DATE) AS dt FROM treatments
  UNION ALL
  SELECT 'treatments' AS t, 'on_trial' AS v, 'str' AS k, pnum, on_trial AS s, CAST(NULL AS DOUBLE) AS d, CAST(NULL AS DATE) AS dt FROM treatments
  UNION ALL
  SELECT 'lab_results' AS t, 'result_id' AS v, 'int' AS k, pnum, CAST(result_id AS VARCHAR) AS s, CAST(result_id AS DOUBLE) AS d, CAST(NULL AS DATE) AS dt FROM lab_results
  UNION ALL
  SELECT 'lab_results' AS t, 'pnum' AS v, 'int' AS k, pnum, CAST(pnum AS VARCHAR) AS s, CAST(pnum AS DOUBLE) AS d, CAST(NULL AS DATE) AS dt FROM lab_results
  UNION ALL
  SELECT 'lab_results' AS t, 'test_code' AS v, 'str' AS k, pnum, test_code AS s, CAST(NULL AS DOUBLE) AS d, CAST(NULL AS DATE) AS dt FROM lab_results
  UNION ALL
  SELECT 'lab_results' AS t, 'value_text' AS v, 'str' AS k, pnum, value_text AS s, CAST(NULL AS DOUBLE) AS d, CAST(NULL AS DATE) AS dt FROM lab_results
  UNION ALL
  SELECT 'lab_results' AS t, 'unit' AS v, 'str' AS k, pnum, unit AS s, CAST(NULL AS DOUBLE) AS d, CAST(NULL AS DATE) AS dt FROM lab_results
  UNION ALL
  SELECT 'lab_results' AS t, 'ref_low' AS v, 'dbl' AS k, pnum, CAST(ref_low AS VARCHAR) AS s, CAST(ref_low AS DOUBLE) AS d, CAST(NULL AS DATE) AS dt FROM lab_results
  UNION ALL
  SELECT 'lab_results' AS t, 'ref_high' AS v, 'dbl' AS k, pnum, CAST(ref_high AS VARCHAR) AS s, CAST(ref_high AS DOUBLE) AS d, CAST(NULL AS DATE) AS dt FROM lab_results
  UNION ALL
  SELECT 'lab_results' AS t, 'collected_at' AS v, 'ts' AS k, pnum, CAST(collected_at AS VARCHAR) AS s, CAST(NULL AS DOUBLE) AS d, CAST(collected_at AS DATE) AS dt FROM lab_results
  UNION ALL
  SELECT 'lab_results' AS t, 'received_at' AS v, 'ts' AS k, pnum, CAST(received_at AS VARCHAR) AS s, CAST(NULL AS DOUBLE) AS d, CAST(received_at AS DATE) AS dt FROM lab_results
  UNION ALL
  SELECT 'lab_results' AS t, 'lab_site' AS v, 'str' AS k, pnum, lab_site AS s, CAST(NULL AS DOUBLE) AS d, CAST(NULL AS DATE) AS dt FROM lab_results
  UNION ALL
  SELECT 'lab_results' AS t, 'result_status' AS v, 'str' AS k, pnum, result_status AS s, CAST(NULL AS DOUBLE) AS d, CAST(NULL AS DATE) AS dt FROM lab_results
  UNION ALL
  SELECT 'lab_results' AS t, 'comment' AS v, 'str' AS k, pnum, comment AS s, CAST(NULL AS DOUBLE) AS d, CAST(NULL AS DATE) AS dt FROM lab_results
), checked AS (
  SELECT c.t AS table_name, c.v AS variable, c.pnum, r.required, r.data_type,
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
)
SELECT table_name, variable, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE dropdown_ok) AS BIGINT) AS passed,
       CAST(count(*) FILTER (WHERE NOT dropdown_ok) AS BIGINT) AS failed
FROM flagged WHERE dropdown_ok IS NOT NULL GROUP BY ALL
