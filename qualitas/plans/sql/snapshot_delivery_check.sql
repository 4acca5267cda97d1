WITH cells AS (
  SELECT snapshot_date, 'Uniqueness' AS dimension, table_name, record_no, NULL AS variable FROM dup_flags
  UNION ALL SELECT snapshot_date, dimension, table_name, record_no, variable FROM cell_flags
), found AS (
  SELECT snapshot_date, dimension, table_name, count(DISTINCT record_no) AS records,
         coalesce(list(DISTINCT variable) FILTER (WHERE variable IS NOT NULL), []) AS has FROM cells GROUP BY ALL
), wanted AS (
  SELECT snapshot_date, dimension, table_name, true AS declared, flatten(list(variables) FILTER (WHERE variables IS NOT NULL)) AS should
  FROM snapshot_tables GROUP BY ALL
), both_sides AS (SELECT *, dimension <> 'Uniqueness' AND should IS NOT NULL AS compared FROM wanted FULL JOIN found USING (snapshot_date, dimension, table_name))
SELECT snapshot_date, dimension, table_name,
       CASE WHEN records IS NULL THEN 'missing' WHEN declared IS NULL THEN 'undeclared' ELSE 'delivered' END AS status,
       coalesce(records, 0) AS records,
       CASE WHEN compared THEN list_sort(list_distinct(list_filter(should, lambda v: v IS NOT NULL AND NOT list_contains(coalesce(has, []), v)))) ELSE [] END AS missing_variables,
       CASE WHEN compared THEN list_sort(list_filter(coalesce(has, []), lambda v: NOT list_contains(should, v))) ELSE [] END AS extra_variables
FROM both_sides
