WITH l AS (
  SELECT test_code, regexp_full_match(value_text, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') AS num,
         ref_low, ref_high, value_text FROM lab_results
), v AS (
  SELECT *, CASE WHEN num THEN CAST(value_text AS DOUBLE) END AS value,
         coalesce(num, false) AND ref_low IS NOT NULL AND ref_high IS NOT NULL AND NOT isnan(ref_low) AND NOT isnan(ref_high) AS iv
  FROM l
)
SELECT test_code, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE num) AS BIGINT) AS numeric_rows,
       CAST(count(*) FILTER (WHERE iv) AS BIGINT) AS with_interval,
       CAST(count(*) FILTER (WHERE iv AND value < ref_low) AS BIGINT) AS below,
       CAST(count(*) FILTER (WHERE iv AND value > ref_high) AS BIGINT) AS above,
       CASE WHEN count(*) FILTER (WHERE iv) = 0 THEN NULL ELSE
         (count(*) FILTER (WHERE iv AND value < ref_low) + count(*) FILTER (WHERE iv AND value > ref_high))
         / count(*) FILTER (WHERE iv) * 100.0 END AS out_share
FROM v GROUP BY test_code
