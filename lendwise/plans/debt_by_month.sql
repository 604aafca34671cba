WITH charged AS (
    SELECT DISTINCT loan_id, member_id, loan_end,
        CASE WHEN loan_end > loan_start THEN greatest(date_diff('day', loan_due, loan_end), 0) * 10 ELSE overdue_fee END
            ::DECIMAL(19,4) AS fee
    FROM loans
    WHERE loan_end < TIMESTAMP '2026-11-20 12:00:00'
),
booked AS (
    SELECT date_trunc('month', loan_end)::DATE AS month, fee AS charged, 0::DECIMAL(19,4) AS received FROM charged
    UNION ALL
    SELECT date_trunc('month', payment_date)::DATE, 0, amount_paid
    FROM payment
    WHERE payment_date < TIMESTAMP '2026-11-20 12:00:00'
),
months AS (
    SELECT unnest(generate_series((SELECT min(month) FROM booked), (SELECT max(month) FROM booked), INTERVAL 1 MONTH))::DATE AS month
),
sums AS (
    SELECT m.month, coalesce(sum(charged), 0) AS charged, coalesce(sum(received), 0) AS received
    FROM months m
    LEFT JOIN booked USING (month)
    GROUP BY m.month
)
SELECT month,
    (sum(charged - received) OVER (ORDER BY month) - charged + received)::DECIMAL(19,4) AS opening_debt,
    charged::DECIMAL(19,4) AS charged,
    received::DECIMAL(19,4) AS received,
    (sum(charged - received) OVER (ORDER BY month))::DECIMAL(19,4) AS closing_debt
FROM sums
