WITH d AS (SELECT *, count(*) AS copies FROM lab_results GROUP BY ALL),
r AS (
  SELECT result_id, count(*) AS versions,
         count(DISTINCT coalesce(value_text, chr(0) || 'null')) AS vals
  FROM d GROUP BY result_id
), sr AS (
  SELECT lab_site, result_id, sum(copies) AS messages, count(*) AS distinct_messages FROM d GROUP BY ALL
)
SELECT lab_site, CAST(count(*) AS BIGINT) AS results, CAST(sum(messages) AS BIGINT) AS messages,
       CAST(sum(distinct_messages) AS BIGINT) AS distinct_messages,
       CAST(sum(messages) - sum(distinct_messages) AS BIGINT) AS resent,
       CAST(count(*) FILTER (WHERE versions >= 2) AS BIGINT) AS corrected_results,
       CAST(count(*) FILTER (WHERE vals >= 2) AS BIGINT) AS value_changed
FROM sr JOIN r USING (result_id) GROUP BY lab_site
