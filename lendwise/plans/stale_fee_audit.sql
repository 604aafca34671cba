-- Loans whose stored fee differs from the fee recalculated at rate 10.
WITH l AS (SELECT DISTINCT * FROM loans),
p AS (
  SELECT loan_id, member_id, overdue_fee AS stored_fee,
         CASE WHEN loan_end IS NOT NULL AND loan_end > loan_start
              THEN CAST(greatest(date_diff('day', loan_due, loan_end), 0) * 10 AS DECIMAL(19,4))
              ELSE overdue_fee END AS recalculated_fee
  FROM l)
SELECT loan_id, member_id, stored_fee, recalculated_fee,
       CAST(recalculated_fee - stored_fee AS DECIMAL(19,4)) AS difference
FROM p WHERE recalculated_fee IS DISTINCT FROM stored_fee
