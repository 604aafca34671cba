-- Open loans past due on 2026-11-20 per item type and age bucket, with the oldest due
-- date and the fee accrued at rate 10; unknown items or types fall under a null type.
WITH l AS (SELECT DISTINCT loan_id, item_id, loan_due FROM loans
           WHERE loan_end IS NULL AND loan_start <= DATE '2026-11-20' AND loan_due < DATE '2026-11-20'),
d AS (SELECT l.*, date_diff('day', l.loan_due, DATE '2026-11-20') AS days FROM l),
b AS (SELECT d.*, CASE WHEN days <= 7 THEN 1 WHEN days <= 30 THEN 2 WHEN days <= 90 THEN 3
                       WHEN days <= 365 THEN 4 ELSE 5 END AS bucket_order FROM d)
SELECT t.item_type, b.bucket_order,
       CASE b.bucket_order WHEN 1 THEN '1-7 days' WHEN 2 THEN '8-30 days' WHEN 3 THEN '31-90 days'
                           WHEN 4 THEN '91-365 days' ELSE 'over 365 days' END AS aging_bucket,
       CAST(count(*) AS BIGINT) AS loans, min(b.loan_due) AS oldest_due,
       CAST(sum(b.days) * 10 AS DECIMAL(19,4)) AS accrued_fee
FROM b
LEFT JOIN catalogue_item i ON i.item_id = b.item_id
LEFT JOIN item_type t ON t.type_id = i.type_id
GROUP BY t.item_type, b.bucket_order
