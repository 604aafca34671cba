-- Members whose loans ended before 2023-11-20 without a fee, or who left before that day.
WITH d AS (
  SELECT member_id, count(*) AS n FROM (SELECT DISTINCT * FROM loans)
  WHERE loan_end < DATE '2023-11-20' AND member_id IS NOT NULL
    AND CASE WHEN loan_end > loan_start THEN greatest(date_diff('day', loan_due, loan_end), 0) * 10 ELSE overdue_fee END = 0
  GROUP BY member_id),
e AS (
  SELECT x.member_id,
         EXISTS (SELECT 1 FROM member_address a WHERE a.address_id = x.address_id)
         AND NOT EXISTS (SELECT 1 FROM members m WHERE m.address_id = x.address_id)
         AND NOT EXISTS (SELECT 1 FROM member_exit r WHERE r.address_id = x.address_id
                         AND (r.end_date IS NULL OR r.end_date >= DATE '2023-11-20')) AS gone
  FROM member_exit x WHERE x.end_date < DATE '2023-11-20')
SELECT member_id, coalesce(d.n, 0) AS loans_detached, e.gone IS NOT NULL AS exit_erased, coalesce(e.gone, false) AS address_erased
FROM d FULL JOIN e USING (member_id)
