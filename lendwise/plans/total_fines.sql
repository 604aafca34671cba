-- Per account: stored fees of the member's loans ended before 2026-11-20 12:00.
WITH l AS (SELECT DISTINCT * FROM loans),
f AS (SELECT member_id, sum(overdue_fee) AS t FROM l
      WHERE CAST(loan_end AS TIMESTAMP) < TIMESTAMP '2026-11-20 12:00:00' GROUP BY member_id)
SELECT a.fine_id, a.member_id, CAST(coalesce(f.t, 0) AS DECIMAL(19,4)) AS total_fine
FROM fine_account a LEFT JOIN f ON f.member_id = a.member_id
