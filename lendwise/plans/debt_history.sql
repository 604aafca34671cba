WITH fees AS (
    SELECT member_id, loan_end AS day,
           CASE WHEN loan_end > loan_start THEN greatest(loan_end - loan_due, 0) * 10 ELSE overdue_fee END AS fee
    FROM (SELECT DISTINCT * FROM loans) WHERE loan_end IS NOT NULL
), moves AS (
    SELECT member_id, day, fee AS charged, 0 AS received FROM fees WHERE fee <> 0
    UNION ALL
    SELECT member_id, payment_date, 0, amount_paid FROM payment
), days AS (
    SELECT member_id, day, sum(charged) AS charged, sum(received) AS received FROM moves GROUP BY ALL
)
SELECT member_id, day, charged::DECIMAL(19, 4) AS charged, received::DECIMAL(19, 4) AS received,
       (sum(charged - received) OVER (PARTITION BY member_id ORDER BY day))::DECIMAL(19, 4) AS debt
FROM days
