-- Item type names outside Book, Journal, DVD, Other Media (case and trailing blanks ignored).
SELECT DISTINCT 'item_type' AS table_name, 'domain' AS rule, 'item_type' AS column_name, CAST(type_id AS VARCHAR) AS row_key
FROM item_type WHERE lower(rtrim(item_type)) NOT IN ('book', 'journal', 'dvd', 'other media')
