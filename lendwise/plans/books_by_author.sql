-- Every author with the number of items credited to them, zero included.
SELECT a.author_id, a.author_first_name, a.author_last_name,
       CAST(coalesce(c.n, 0) AS BIGINT) AS item_count
FROM author a
LEFT JOIN (SELECT author_id, count(*) AS n FROM catalogue_item GROUP BY author_id) c
  ON c.author_id = a.author_id
