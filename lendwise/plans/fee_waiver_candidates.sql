-- Members owing money (fees of loans ended before 2026-11-20 at rate 10, minus all payments)
-- whose fee-bearing loans all came back at most 3 days late.
WITH l AS (SELECT DISTINCT loan_id, member_id, loan_start, loan_due, loan_end, overdue_fee FROM loans
           WHERE loan_end <= DATE '2026-11-20'),
f AS (SELECT member_id,
             greatest(date_diff('day', loan_due, loan_end), 0) AS late_days,
             CAST(CASE WHEN loan_end IS NOT NULL AND loan_end > loan_start
                       THEN greatest(date_diff('day', loan_due, loan_end), 0) * 10
                       ELSE overdue_fee END AS DECIMAL(19,4)) AS fee
      FROM l),
m AS (SELECT member_id, CAST(coalesce(sum(fee), 0) AS DECIMAL(19,4)) AS total_fine,
             count(*) FILTER (WHERE fee > 0 AND late_days BETWEEN 1 AND 3) AS late_within_grace,
             count(*) FILTER (WHERE fee > 0 AND late_days > 3) AS late_beyond_grace
      FROM f GROUP BY member_id),
p AS (SELECT member_id, sum(amount_paid) AS amount_paid FROM payment GROUP BY member_id)
SELECT m.member_id, CAST(m.late_within_grace AS BIGINT) AS late_within_grace, m.total_fine,
       CAST(coalesce(p.amount_paid, 0) AS DECIMAL(19,4)) AS amount_paid,
       CAST(m.total_fine - coalesce(p.amount_paid, 0) AS DECIMAL(19,4)) AS outstanding_debt
FROM m LEFT JOIN p ON p.member_id = m.member_id
WHERE m.total_fine - coalesce(p.amount_paid, 0) > 0 AND m.late_beyond_grace = 0
