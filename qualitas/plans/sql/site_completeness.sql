WITH req AS (SELECT DISTINCT variable FROM data_dictionary WHERE table_name = 'patients' AND required),
p AS (
  SELECT site_code,
    CASE WHEN 'pnum' IN (SELECT variable FROM req) AND pnum IS NOT NULL THEN 1 ELSE 0 END
    + CASE WHEN 'site_code' IN (SELECT variable FROM req) AND NOT (site_code IS NULL OR regexp_full_match(site_code, '[ \t\r\n]*')) THEN 1 ELSE 0 END
    + CASE WHEN 'given_name' IN (SELECT variable FROM req) AND NOT (given_name IS NULL OR regexp_full_match(given_name, '[ \t\r\n]*')) THEN 1 ELSE 0 END
    + CASE WHEN 'family_name' IN (SELECT variable FROM req) AND NOT (family_name IS NULL OR regexp_full_match(family_name, '[ \t\r\n]*')) THEN 1 ELSE 0 END
    + CASE WHEN 'sex' IN (SELECT variable FROM req) AND NOT (sex IS NULL OR regexp_full_match(sex, '[ \t\r\n]*')) THEN 1 ELSE 0 END
    + CASE WHEN 'birth_date' IN (SELECT variable FROM req) AND NOT (birth_date IS NULL OR regexp_full_match(birth_date, '[ \t\r\n]*')) THEN 1 ELSE 0 END
    + CASE WHEN 'death_date' IN (SELECT variable FROM req) AND NOT (death_date IS NULL OR regexp_full_match(death_date, '[ \t\r\n]*')) THEN 1 ELSE 0 END
    + CASE WHEN 'postcode' IN (SELECT variable FROM req) AND NOT (postcode IS NULL OR regexp_full_match(postcode, '[ \t\r\n]*')) THEN 1 ELSE 0 END
    + CASE WHEN 'email' IN (SELECT variable FROM req) AND NOT (email IS NULL OR regexp_full_match(email, '[ \t\r\n]*')) THEN 1 ELSE 0 END
    + CASE WHEN 'consent_status' IN (SELECT variable FROM req) AND NOT (consent_status IS NULL OR regexp_full_match(consent_status, '[ \t\r\n]*')) THEN 1 ELSE 0 END
    + CASE WHEN 'enrolled_at' IN (SELECT variable FROM req) AND enrolled_at IS NOT NULL THEN 1 ELSE 0 END
    + CASE WHEN 'updated_at' IN (SELECT variable FROM req) AND updated_at IS NOT NULL THEN 1 ELSE 0 END
    + CASE WHEN 'notes' IN (SELECT variable FROM req) AND NOT (notes IS NULL OR regexp_full_match(notes, '[ \t\r\n]*')) THEN 1 ELSE 0 END
    AS passed
  FROM patients
)
SELECT site_code, CAST(count(*) AS BIGINT) AS rows, CAST(sum(passed) AS BIGINT) AS passed,
       CAST(count(*) * (SELECT count(*) FROM req) AS BIGINT) AS total,
       sum(passed) / (count(*) * (SELECT count(*) FROM req)) * 100.0 AS score
FROM p GROUP BY site_code
