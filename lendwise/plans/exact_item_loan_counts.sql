-- Distinct loans per item.
SELECT item_id, count(DISTINCT loan_id) AS loans FROM loans GROUP BY item_id
