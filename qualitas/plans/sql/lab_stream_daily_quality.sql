WITH l AS (SELECT *, CAST(received_at AS DATE) AS received_day FROM lab_results),
reg AS (SELECT DISTINCT pnum FROM patients WHERE pnum IS NOT NULL),
d AS (
  SELECT received_day, count(*) AS messages, count(DISTINCT result_id) AS distinct_results,
         count(*) FILTER (WHERE regexp_full_match(value_text, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?')) AS numeric_values,
         count(*) FILTER (WHERE pnum IS NULL OR pnum = 999999999 OR pnum NOT IN (SELECT pnum FROM reg)) AS unmatched,
         count(*) FILTER (WHERE received_at > collected_at + INTERVAL 72 HOUR) AS late
  FROM l GROUP BY received_day
), dr AS (
  SELECT received_day, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM l) GROUP BY received_day
)
SELECT received_day, CAST(messages AS BIGINT) AS messages, CAST(distinct_results AS BIGINT) AS distinct_results,
       CAST(messages - distinct_rows AS BIGINT) AS resent, CAST(numeric_values AS BIGINT) AS numeric_values,
       CAST(unmatched AS BIGINT) AS unmatched, CAST(late AS BIGINT) AS late
FROM d JOIN dr USING (received_day)
