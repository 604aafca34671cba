-- Items marked on loan with no open loan, or available with an open loan.
WITH o AS (SELECT item_id, count(DISTINCT loan_id) AS n FROM loans WHERE loan_end IS NULL GROUP BY item_id),
j AS (
  SELECT i.item_id, i.current_status, CAST(coalesce(o.n, 0) AS BIGINT) AS open_loans,
         lower(rtrim(i.current_status)) AS s
  FROM catalogue_item i LEFT JOIN o ON o.item_id = i.item_id)
SELECT item_id, current_status, open_loans,
       CASE WHEN s = 'loan' THEN 'no_open_loan' ELSE 'available_but_out' END AS issue
FROM j
WHERE (s = 'loan' AND open_loans = 0) OR (s = 'available' AND open_loans > 0)
