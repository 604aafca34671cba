-- The hundred members owing most after a fresh ledger run (rate 10, as of 2026-11-20 12:00).
WITH l AS (SELECT DISTINCT * FROM loans),
p AS (SELECT member_id, loan_end, CASE WHEN loan_end IS NOT NULL AND loan_end > loan_start THEN CAST(greatest(date_diff('day', loan_due, loan_end), 0) * 10 AS DECIMAL(19,4)) ELSE overdue_fee END AS fee FROM l),
f AS (SELECT member_id, sum(fee) AS t FROM p
      WHERE CAST(loan_end AS TIMESTAMP) < TIMESTAMP '2026-11-20 12:00:00' GROUP BY member_id),
pay AS (SELECT member_id, sum(amount_paid) AS paid FROM payment GROUP BY member_id),
acc AS (
  SELECT DISTINCT a.member_id, coalesce(f.t, 0) AS t, coalesce(pay.paid, 0) AS paid,
         coalesce(f.t, 0) - coalesce(pay.paid, 0) AS debt
  FROM fine_account a
  LEFT JOIN f ON f.member_id = a.member_id
  LEFT JOIN pay ON pay.member_id = a.member_id),
r AS (SELECT *, row_number() OVER (ORDER BY debt DESC, member_id) AS rank FROM acc WHERE debt > 0)
SELECT CAST(rank AS INTEGER) AS rank, member_id, CAST(t AS DECIMAL(19,4)) AS total_fine,
       CAST(paid AS DECIMAL(19,4)) AS amount_paid, CAST(debt AS DECIMAL(19,4)) AS outstanding_debt
FROM r WHERE rank <= 100
