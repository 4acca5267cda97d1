WITH cols AS (
  SELECT 'patients' AS table_name, column_name AS variable FROM (DESCRIBE patients)
  UNION ALL SELECT 'diagnoses', column_name FROM (DESCRIBE diagnoses)
  UNION ALL SELECT 'treatments', column_name FROM (DESCRIBE treatments)
  UNION ALL SELECT 'lab_results', column_name FROM (DESCRIBE lab_results)
), rules AS (SELECT DISTINCT table_name, variable FROM data_dictionary)
SELECT c.table_name, c.variable, 'no_rule' AS issue FROM cols c
WHERE NOT EXISTS (SELECT 1 FROM rules r WHERE r.table_name = c.table_name AND r.variable = c.variable)
UNION ALL
SELECT r.table_name, r.variable, CASE WHEN r.table_name IN ('patients', 'diagnoses', 'treatments', 'lab_results') THEN 'no_column' ELSE 'no_table' END
FROM rules r WHERE NOT EXISTS (SELECT 1 FROM cols c WHERE r.table_name = c.table_name AND r.variable = c.variable)
