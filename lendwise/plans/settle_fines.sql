WITH charged AS (
    SELECT DISTINCT loan_id, member_id, loan_end,
        CASE WHEN loan_end > loan_start THEN greatest(date_diff('day', loan_due, loan_end), 0) * 10 ELSE overdue_fee END
            ::DECIMAL(19,4) AS fee
    FROM loans
    WHERE loan_end < TIMESTAMP '2026-11-20 12:00:00'
),
money AS (SELECT member_id, greatest(sum(amount_paid), 0) AS paid FROM payment GROUP BY member_id),
owed AS (
    SELECT c.*, coalesce(m.paid, 0) AS paid,
        sum(fee) OVER (PARTITION BY c.member_id ORDER BY loan_end, loan_id) - fee AS owed_before
    FROM charged c
    LEFT JOIN money m USING (member_id)
    WHERE fee > 0
),
covered AS (
    SELECT *, greatest(least(fee, paid - owed_before), 0)::DECIMAL(19,4) AS settled FROM owed
)
SELECT loan_id, member_id, loan_end, fee, settled, (fee - settled)::DECIMAL(19,4) AS still_open
FROM covered
