-- Exact distinct borrowers per start month and item type (what the estimate approximates).
SELECT CAST(date_trunc('month', l.loan_start) AS DATE) AS month, t.item_type,
       CAST(count(DISTINCT l.member_id) AS BIGINT) AS borrowers
FROM loans l
JOIN catalogue_item i ON i.item_id = l.item_id
JOIN item_type t ON t.type_id = i.type_id
GROUP BY 1, 2
