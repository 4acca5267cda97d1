WITH snaps AS (
  SELECT snapshot_date, lag(snapshot_date) OVER (ORDER BY snapshot_date) AS previous_date
  FROM (SELECT DISTINCT snapshot_date FROM dup_flags)
), d AS (
  SELECT DISTINCT snapshot_date, pnum FROM dup_flags WHERE is_duplicate AND pnum IS NOT NULL
), pairs AS (SELECT * FROM snaps WHERE previous_date IS NOT NULL),
now_ AS (SELECT p.snapshot_date, p.previous_date, d.pnum FROM pairs p JOIN d ON d.snapshot_date = p.snapshot_date),
before_ AS (SELECT p.snapshot_date, p.previous_date, d.pnum FROM pairs p JOIN d ON d.snapshot_date = p.previous_date)
SELECT coalesce(n.snapshot_date, b.snapshot_date) AS snapshot_date,
       coalesce(n.previous_date, b.previous_date) AS previous_date,
       coalesce(n.pnum, b.pnum) AS pnum,
       CASE WHEN n.pnum IS NOT NULL AND b.pnum IS NOT NULL THEN 'persisting'
            WHEN n.pnum IS NOT NULL THEN 'new' ELSE 'resolved' END AS status
FROM now_ n FULL JOIN before_ b ON n.snapshot_date = b.snapshot_date AND n.pnum = b.pnum
