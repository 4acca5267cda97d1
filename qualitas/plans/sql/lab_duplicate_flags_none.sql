SELECT l.*, count(*) OVER (PARTITION BY result_id) > 1 AS is_duplicate FROM lab_results l
