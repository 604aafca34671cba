-- Requested removals of catalogue items: archived on 2026-11-20 unless a loan refers to them.
WITH req AS (SELECT DISTINCT item_id FROM desk_requests WHERE request_kind = 'remove_item' AND item_id IS NOT NULL),
cur AS (SELECT DISTINCT i.item_id FROM catalogue_item i JOIN req ON req.item_id = i.item_id),
refs AS (SELECT DISTINCT item_id FROM loans WHERE item_id IS NOT NULL)
SELECT c.item_id,
       CASE WHEN r.item_id IS NULL THEN 'archived' ELSE 'blocked' END AS outcome,
       CASE WHEN r.item_id IS NULL THEN DATE '2026-11-20' END AS date_identified
FROM cur c LEFT JOIN refs r ON r.item_id = c.item_id
