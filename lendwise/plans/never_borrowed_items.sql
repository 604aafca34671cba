-- Catalogue items that no loan names, with their type and author where known.
SELECT i.item_id, i.title, t.item_type, a.author_first_name, a.author_last_name, i.date_added, i.current_status
FROM catalogue_item i
LEFT JOIN item_type t ON t.type_id = i.type_id
LEFT JOIN author a ON a.author_id = i.author_id
WHERE NOT EXISTS (SELECT 1 FROM loans l WHERE l.item_id = i.item_id)
