-- The title search for the prefix 'The' through the table function (no ordering).
SELECT i.item_id, i.title, i.published_year, i.isbn, t.item_type,
       a.author_first_name, a.author_last_name, i.current_status
FROM catalogue_item i
JOIN item_type t ON t.type_id = i.type_id
JOIN author a ON a.author_id = i.author_id
WHERE lower(i.title) LIKE 'the%'
