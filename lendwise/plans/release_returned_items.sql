-- Items of loans whose latest change is a return become Available; others keep their status.
WITH w AS (
  SELECT * FROM (SELECT DISTINCT * FROM loan_changes)
  QUALIFY row_number() OVER (PARTITION BY loan_id ORDER BY seq DESC) = 1),
r AS (SELECT DISTINCT item_id FROM w WHERE op = 'update' AND loan_end IS NOT NULL)
SELECT i.item_id, i.title,
       CASE WHEN i.item_id IN (SELECT item_id FROM r) THEN 'Available' ELSE i.current_status END AS current_status
FROM catalogue_item i
