-- Every loan's fee recalculated at rate 10.
WITH l AS (SELECT DISTINCT * FROM loans)
SELECT loan_id, loan_start, loan_due, loan_end,
       CASE WHEN loan_end IS NOT NULL AND loan_end > loan_start
            THEN CAST(greatest(date_diff('day', loan_due, loan_end), 0) * 10 AS DECIMAL(19,4))
            ELSE overdue_fee END AS overdue_fee
FROM l
