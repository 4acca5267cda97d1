SELECT l.*, row_number() OVER (PARTITION BY result_id
    ORDER BY pnum NULLS FIRST, test_code NULLS FIRST, value_text NULLS FIRST, unit NULLS FIRST,
             ref_low NULLS FIRST, ref_high NULLS FIRST, collected_at NULLS FIRST, received_at NULLS FIRST,
             lab_site NULLS FIRST, result_status NULLS FIRST, comment NULLS FIRST) > 1 AS is_duplicate
FROM lab_results l
