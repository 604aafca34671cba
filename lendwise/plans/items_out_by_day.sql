WITH l AS (
    SELECT DISTINCT loans.loan_id, loans.loan_start, loans.loan_end, item_type.item_type
    FROM loans
    JOIN catalogue_item USING (item_id)
    JOIN item_type USING (type_id)
    WHERE loans.loan_start <= DATE '2026-11-20'
),
days AS (
    SELECT unnest(generate_series((SELECT min(loan_start) FROM l), DATE '2026-11-20', INTERVAL 1 DAY))::DATE AS day
)
SELECT d.day, t.item_type, count(l.loan_id) AS loans_out
FROM days d
CROSS JOIN (SELECT DISTINCT item_type FROM l) t
LEFT JOIN l ON l.item_type = t.item_type AND l.loan_start <= d.day AND (l.loan_end IS NULL OR l.loan_end > d.day)
GROUP BY ALL
