-- Open loans past due on 2026-11-20, with days overdue and the fee accrued at rate 10.
WITH l AS (SELECT DISTINCT * FROM loans
           WHERE loan_end IS NULL AND loan_start <= DATE '2026-11-20' AND loan_due < DATE '2026-11-20')
SELECT l.loan_id, l.member_id, l.item_id, i.title, m.email, l.loan_due,
       CAST(date_diff('day', l.loan_due, DATE '2026-11-20') AS INTEGER) AS days_overdue,
       CAST(date_diff('day', l.loan_due, DATE '2026-11-20') * 10 AS DECIMAL(19,4)) AS accrued_fee
FROM l
LEFT JOIN catalogue_item i ON i.item_id = l.item_id
LEFT JOIN members m ON m.member_id = l.member_id
