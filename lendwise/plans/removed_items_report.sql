-- Items archived by the removal requests (no loan refers to them), with type and author.
WITH req AS (SELECT DISTINCT item_id FROM desk_requests WHERE request_kind = 'remove_item' AND item_id IS NOT NULL),
arch AS (
  SELECT i.* FROM catalogue_item i
  WHERE i.item_id IN (SELECT item_id FROM req)
    AND NOT EXISTS (SELECT 1 FROM loans l WHERE l.item_id = i.item_id))
SELECT a.item_id, a.title, a.isbn, DATE '2026-11-20' AS date_identified, t.item_type,
       au.author_first_name, au.author_last_name
FROM arch a
JOIN item_type t ON t.type_id = a.type_id
JOIN author au ON au.author_id = a.author_id
