WITH l AS (SELECT DISTINCT * FROM loans)
SELECT a.loan_id, a.item_id, a.member_id, a.loan_start,
    count(*) AS still_out,
    arg_max(b.loan_id, (b.loan_start, b.loan_id)) AS previous_loan_id
FROM l a
JOIN l b ON a.item_id = b.item_id
    AND (b.loan_start < a.loan_start OR (b.loan_start = a.loan_start AND b.loan_id < a.loan_id))
    AND (b.loan_end IS NULL OR b.loan_end > a.loan_start)
GROUP BY ALL
