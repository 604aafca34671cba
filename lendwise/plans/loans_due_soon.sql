-- Loans due within five days of 2026-11-20 12:00 whose item is marked on loan.
WITH l AS (SELECT DISTINCT * FROM loans)
SELECT l.loan_id, l.item_id, l.member_id, i.title, i.current_status, l.loan_start, l.loan_due
FROM l JOIN catalogue_item i ON i.item_id = l.item_id
WHERE CAST(l.loan_due AS TIMESTAMP) >= TIMESTAMP '2026-11-20 12:00:00'
  AND CAST(l.loan_due AS TIMESTAMP) <= TIMESTAMP '2026-11-20 12:00:00' + INTERVAL 5 DAY
  AND lower(rtrim(i.current_status)) = 'loan'
