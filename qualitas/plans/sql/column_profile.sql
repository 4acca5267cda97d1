WITH cells AS (
  SELECT 'patients' AS t, 'pnum' AS c, CAST(pnum AS VARCHAR) AS s, 'n' AS k, CAST(NULL AS INTEGER) AS len FROM patients
  UNION ALL SELECT 'patients', 'site_code', site_code, 's', length(site_code) FROM patients
  UNION ALL SELECT 'patients', 'given_name', given_name, 's', length(given_name) FROM patients
  UNION ALL SELECT 'patients', 'family_name', family_name, 's', length(family_name) FROM patients
  UNION ALL SELECT 'patients', 'sex', sex, 's', length(sex) FROM patients
  UNION ALL SELECT 'patients', 'birth_date', birth_date, 's', length(birth_date) FROM patients
  UNION ALL SELECT 'patients', 'death_date', death_date, 's', length(death_date) FROM patients
  UNION ALL SELECT 'patients', 'postcode', postcode, 's', length(postcode) FROM patients
  UNION ALL SELECT 'patients', 'email', email, 's', length(email) FROM patients
  UNION ALL SELECT 'patients', 'consent_status', consent_status, 's', length(consent_status) FROM patients
  UNION ALL SELECT 'patients', 'enrolled_at', CAST(enrolled_at AS VARCHAR), 'n', NULL FROM patients
  UNION ALL SELECT 'patients', 'updated_at', CAST(updated_at AS VARCHAR), 'n', NULL FROM patients
  UNION ALL SELECT 'patients', 'notes', notes, 's', length(notes) FROM patients
  UNION ALL SELECT 'diagnoses', 'pnum', CAST(pnum AS VARCHAR), 'n', NULL FROM diagnoses
  UNION ALL SELECT 'diagnoses', 'diagnosis_no', CAST(diagnosis_no AS VARCHAR), 'n', NULL FROM diagnoses
  UNION ALL SELECT 'diagnoses', 'diagnosis_date', diagnosis_date, 's', length(diagnosis_date) FROM diagnoses
  UNION ALL SELECT 'diagnoses', 'icd10_code', icd10_code, 's', length(icd10_code) FROM diagnoses
  UNION ALL SELECT 'diagnoses', 'primary_site', primary_site, 's', length(primary_site) FROM diagnoses
  UNION ALL SELECT 'diagnoses', 'stage', stage, 's', length(stage) FROM diagnoses
  UNION ALL SELECT 'diagnoses', 'histology', histology, 's', length(histology) FROM diagnoses
  UNION ALL SELECT 'diagnoses', 'grade', grade, 's', length(grade) FROM diagnoses
  UNION ALL SELECT 'diagnoses', 'age_at_diagnosis', age_at_diagnosis, 's', length(age_at_diagnosis) FROM diagnoses
  UNION ALL SELECT 'diagnoses', 'report_url', report_url, 's', length(report_url) FROM diagnoses
  UNION ALL SELECT 'treatments', 'pnum', CAST(pnum AS VARCHAR), 'n', NULL FROM treatments
  UNION ALL SELECT 'treatments', 'line_no', CAST(line_no AS VARCHAR), 'n', NULL FROM treatments
  UNION ALL SELECT 'treatments', 'regimen', regimen, 's', length(regimen) FROM treatments
  UNION ALL SELECT 'treatments', 'drug_codes', CASE WHEN drug_codes IS NOT NULL THEN CAST(to_json(drug_codes) AS VARCHAR) END, 'a', len(drug_codes) FROM treatments
  UNION ALL SELECT 'treatments', 'start_date', start_date, 's', length(start_date) FROM treatments
  UNION ALL SELECT 'treatments', 'end_date', end_date, 's', length(end_date) FROM treatments
  UNION ALL SELECT 'treatments', 'cycles', cycles, 's', length(cycles) FROM treatments
  UNION ALL SELECT 'treatments', 'dose_mg', CASE WHEN NOT isnan(dose_mg) THEN CAST(dose_mg AS VARCHAR) END, 'n', NULL FROM treatments
  UNION ALL SELECT 'treatments', 'response', response, 's', length(response) FROM treatments
  UNION ALL SELECT 'treatments', 'on_trial', on_trial, 's', length(on_trial) FROM treatments
  UNION ALL SELECT 'lab_results', 'result_id', CAST(result_id AS VARCHAR), 'n', NULL FROM lab_results
  UNION ALL SELECT 'lab_results', 'pnum', CAST(pnum AS VARCHAR), 'n', NULL FROM lab_results
  UNION ALL SELECT 'lab_results', 'test_code', test_code, 's', length(test_code) FROM lab_results
  UNION ALL SELECT 'lab_results', 'value_text', value_text, 's', length(value_text) FROM lab_results
  UNION ALL SELECT 'lab_results', 'unit', unit, 's', length(unit) FROM lab_results
  UNION ALL SELECT 'lab_results', 'ref_low', CASE WHEN NOT isnan(ref_low) THEN CAST(ref_low AS VARCHAR) END, 'n', NULL FROM lab_results
  UNION ALL SELECT 'lab_results', 'ref_high', CASE WHEN NOT isnan(ref_high) THEN CAST(ref_high AS VARCHAR) END, 'n', NULL FROM lab_results
  UNION ALL SELECT 'lab_results', 'collected_at', CAST(collected_at AS VARCHAR), 'n', NULL FROM lab_results
  UNION ALL SELECT 'lab_results', 'received_at', CAST(received_at AS VARCHAR), 'n', NULL FROM lab_results
  UNION ALL SELECT 'lab_results', 'lab_site', lab_site, 's', length(lab_site) FROM lab_results
  UNION ALL SELECT 'lab_results', 'result_status', result_status, 's', length(result_status) FROM lab_results
  UNION ALL SELECT 'lab_results', 'comment', comment, 's', length(comment) FROM lab_results
)
SELECT t AS table_name, c AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE s IS NULL) AS BIGINT) AS nulls,
       CAST(count(*) FILTER (WHERE k = 's' AND regexp_full_match(s, '[ \t\r\n]*')) AS BIGINT) AS blanks,
       CAST(count(DISTINCT s) AS BIGINT) AS distinct_values,
       CAST(min(len) AS INTEGER) AS min_length, CAST(max(len) AS INTEGER) AS max_length
FROM cells GROUP BY t, c
