WITH n AS (SELECT pnum, count(*) AS source_rows FROM patients WHERE pnum IS NOT NULL GROUP BY pnum),
r AS (
  SELECT *, row_number() OVER (PARTITION BY pnum ORDER BY updated_at DESC NULLS LAST,
      site_code DESC NULLS LAST, given_name DESC NULLS LAST, family_name DESC NULLS LAST, sex DESC NULLS LAST,
      birth_date DESC NULLS LAST, death_date DESC NULLS LAST, postcode DESC NULLS LAST, email DESC NULLS LAST,
      consent_status DESC NULLS LAST, enrolled_at DESC NULLS LAST, notes DESC NULLS LAST) AS rn
  FROM patients WHERE pnum IS NOT NULL
)
SELECT r.pnum, site_code, given_name, family_name, sex, birth_date, death_date, postcode, email, consent_status,
       enrolled_at, updated_at, notes, CAST(n.source_rows AS BIGINT) AS source_rows
FROM r JOIN n USING (pnum) WHERE rn = 1
