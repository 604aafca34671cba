WITH states AS (
    SELECT DISTINCT loan_id, NULL::BIGINT AS seq, member_id, item_id, loan_start, loan_due, loan_end, overdue_fee,
        NULL::TIMESTAMP AS recorded_from
    FROM loans
    UNION ALL
    SELECT DISTINCT loan_id, seq, member_id, item_id, loan_start, loan_due, loan_end, overdue_fee, ingested_at::TIMESTAMP
    FROM loan_changes
)
SELECT loan_id,
    CAST(row_number() OVER w AS INTEGER) AS version,
    seq, member_id, item_id, loan_start, loan_due, loan_end, overdue_fee, recorded_from,
    lead(recorded_from) OVER w AS recorded_to,
    row_number() OVER w = count(*) OVER (PARTITION BY loan_id) AS is_current
FROM states
WINDOW w AS (PARTITION BY loan_id ORDER BY seq NULLS FIRST)
