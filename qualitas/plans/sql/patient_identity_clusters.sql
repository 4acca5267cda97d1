WITH RECURSIVE keyed AS (
  SELECT DISTINCT pnum,
         regexp_replace(trim(lower(nfc_normalize(given_name))), '\s+', ' ', 'g') || chr(1) ||
         regexp_replace(trim(lower(nfc_normalize(family_name))), '\s+', ' ', 'g') || chr(1) || trim(birth_date) AS k
  FROM patients
  WHERE pnum IS NOT NULL AND trim(given_name) <> '' AND trim(family_name) <> '' AND trim(birth_date) <> ''
), edges AS (
  SELECT DISTINCT a.pnum AS src, b.pnum AS dst FROM keyed a JOIN keyed b USING (k)
), walk(src, dst) AS (
  SELECT src, dst FROM edges
  UNION
  SELECT w.src, e.dst FROM walk w JOIN edges e ON w.dst = e.src
)
SELECT src AS pnum, min(dst) AS cluster_id, CAST(count(DISTINCT dst) AS BIGINT) AS cluster_size
FROM walk GROUP BY src HAVING count(DISTINCT dst) >= 2
