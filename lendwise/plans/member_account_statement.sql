-- Per current member: loans, open loans, fees owed at 2026-11-20 12:00 (rate 10), paid, balance.
WITH l AS (
  SELECT DISTINCT loan_id, member_id, loan_start, loan_due, loan_end,
         CASE WHEN loan_end IS NOT NULL AND loan_end > loan_start
              THEN CAST(greatest(date_diff('day', loan_due, loan_end), 0) * 10 AS DECIMAL(19,4))
              ELSE overdue_fee END AS fee
  FROM loans),
ls AS (
  SELECT member_id, count(*) AS loans, count(*) FILTER (WHERE loan_end IS NULL) AS open_loans,
         sum(fee) FILTER (WHERE CAST(loan_end AS TIMESTAMP) < TIMESTAMP '2026-11-20 12:00:00') AS total_fine
  FROM l GROUP BY member_id),
ps AS (SELECT member_id, sum(amount_paid) AS paid FROM payment GROUP BY member_id)
SELECT m.member_id, CAST(coalesce(ls.loans, 0) AS BIGINT) AS loans,
       CAST(coalesce(ls.open_loans, 0) AS BIGINT) AS open_loans,
       CAST(coalesce(ls.total_fine, 0) AS DECIMAL(19,4)) AS total_fine,
       CAST(coalesce(ps.paid, 0) AS DECIMAL(19,4)) AS amount_paid,
       CAST(coalesce(ls.total_fine, 0) - coalesce(ps.paid, 0) AS DECIMAL(19,4)) AS balance
FROM members m
LEFT JOIN ls ON ls.member_id = m.member_id
LEFT JOIN ps ON ps.member_id = m.member_id
