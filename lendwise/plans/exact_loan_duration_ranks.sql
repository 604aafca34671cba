-- Sorted days on loan per item type over returned loans, with each value's position.
WITH r AS (
  SELECT DISTINCT l.loan_id, t.item_type, CAST(date_diff('day', l.loan_start, l.loan_end) AS INTEGER) AS days
  FROM loans l
  JOIN catalogue_item i ON i.item_id = l.item_id
  JOIN item_type t ON t.type_id = i.type_id
  WHERE l.loan_end IS NOT NULL AND l.loan_end >= l.loan_start)
SELECT item_type, days, row_number() OVER (PARTITION BY item_type ORDER BY days) AS pos,
       count(*) OVER (PARTITION BY item_type) AS n
FROM r
