WITH d AS (SELECT DISTINCT * FROM lab_results),
r AS (
  SELECT *, row_number() OVER (PARTITION BY result_id ORDER BY received_at DESC NULLS LAST,
      (result_status = 'corrected') DESC NULLS LAST, pnum DESC NULLS LAST, test_code DESC NULLS LAST,
      value_text DESC NULLS LAST, unit DESC NULLS LAST, ref_low DESC NULLS LAST, ref_high DESC NULLS LAST,
      collected_at DESC NULLS LAST, lab_site DESC NULLS LAST, result_status DESC NULLS LAST,
      comment DESC NULLS LAST) AS rn
  FROM d
)
SELECT result_id, pnum, test_code, value_text, unit, ref_low, ref_high, collected_at, received_at, lab_site, result_status, comment
FROM r WHERE rn = 1
