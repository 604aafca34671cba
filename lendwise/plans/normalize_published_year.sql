-- Integer publication years pass through unchanged.
SELECT item_id, CAST(published_year AS INTEGER) AS published_year FROM catalogue_item
