-- Open merged loans per catalogue item, and whether the item is available.
WITH lw AS (
  SELECT * FROM (SELECT DISTINCT * FROM loan_changes)
  QUALIFY row_number() OVER (PARTITION BY loan_id ORDER BY seq DESC) = 1),
ml AS (
  SELECT loan_id, member_id, item_id, loan_start, loan_due, loan_end, overdue_fee FROM lw
  UNION ALL
  SELECT DISTINCT loan_id, member_id, item_id, loan_start, loan_due, loan_end, overdue_fee FROM loans b
  WHERE NOT EXISTS (SELECT 1 FROM lw WHERE lw.loan_id = b.loan_id)),
o AS (SELECT item_id, count(*) AS n FROM ml WHERE loan_end IS NULL GROUP BY item_id)
SELECT i.item_id, CAST(coalesce(o.n, 0) AS BIGINT) AS open_loans, coalesce(o.n, 0) = 0 AS available
FROM catalogue_item i LEFT JOIN o ON o.item_id = i.item_id
