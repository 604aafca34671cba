-- Per item added by 2026-11-20: loans started by then, days on the shelf (at least 1)
-- and loans per year on the shelf; items never borrowed have zero loans.
WITH l AS (SELECT item_id, count(DISTINCT loan_id) AS loans FROM loans
           WHERE loan_start <= DATE '2026-11-20' GROUP BY item_id)
SELECT i.item_id, i.title, i.date_added,
       CAST(greatest(date_diff('day', i.date_added, DATE '2026-11-20'), 1) AS INTEGER) AS days_on_shelf,
       CAST(coalesce(l.loans, 0) AS BIGINT) AS loans,
       coalesce(l.loans, 0) * 365.0 / greatest(date_diff('day', i.date_added, DATE '2026-11-20'), 1) AS loans_per_year
FROM catalogue_item i
LEFT JOIN l ON l.item_id = i.item_id
WHERE i.date_added <= DATE '2026-11-20'
