WITH m AS (SELECT DISTINCT * FROM lab_results), v AS (
  SELECT test_code, lab_site, CAST(value_text AS DOUBLE) AS x FROM m
  WHERE regexp_full_match(value_text, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?')
), sites AS (
  SELECT s.test_code, s.lab_site, s.n, t.n - s.n AS others
  FROM (SELECT test_code, lab_site, count(*) AS n FROM v GROUP BY ALL) s
  JOIN (SELECT test_code, count(*) AS n FROM v GROUP BY ALL) t USING (test_code)
), points AS (
  SELECT s.test_code, s.lab_site, s.n, s.others, v.x,
         count(*) FILTER (WHERE v.lab_site IS NOT DISTINCT FROM s.lab_site) AS mine,
         count(*) FILTER (WHERE v.lab_site IS DISTINCT FROM s.lab_site) AS theirs
  FROM sites s JOIN v USING (test_code) GROUP BY ALL
), shares AS (
  SELECT *, sum(mine) OVER w / n AS f, CASE WHEN others > 0 THEN sum(theirs) OVER w / others END AS g
  FROM points WINDOW w AS (PARTITION BY test_code, lab_site ORDER BY x)
)
SELECT test_code, lab_site, n AS site_values, others AS other_values, max(abs(f - g)) AS distance
FROM shares GROUP BY ALL
