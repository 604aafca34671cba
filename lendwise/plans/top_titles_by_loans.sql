-- The ten most borrowed known items; ties by smaller item id.
WITH c AS (
  SELECT l.item_id, i.title, count(DISTINCT l.loan_id) AS loans
  FROM loans l JOIN catalogue_item i ON i.item_id = l.item_id
  GROUP BY l.item_id, i.title)
SELECT CAST(row_number() OVER (ORDER BY loans DESC, item_id) AS INTEGER) AS rank,
       item_id, title, CAST(loans AS BIGINT) AS loans
FROM c ORDER BY loans DESC, item_id LIMIT 10
