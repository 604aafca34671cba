-- Text values longer than their declared width once trailing blanks are removed.
SELECT DISTINCT * FROM (
SELECT 'member_address' AS table_name, 'length' AS rule, 'address1' AS column_name, CAST(address_id AS VARCHAR) AS row_key FROM member_address WHERE length(rtrim(address1)) > 100
UNION ALL
SELECT 'member_address' AS table_name, 'length' AS rule, 'address2' AS column_name, CAST(address_id AS VARCHAR) AS row_key FROM member_address WHERE length(rtrim(address2)) > 100
UNION ALL
SELECT 'member_address' AS table_name, 'length' AS rule, 'state' AS column_name, CAST(address_id AS VARCHAR) AS row_key FROM member_address WHERE length(rtrim(state)) > 50
UNION ALL
SELECT 'member_address' AS table_name, 'length' AS rule, 'postcode' AS column_name, CAST(address_id AS VARCHAR) AS row_key FROM member_address WHERE length(rtrim(postcode)) > 7
UNION ALL
SELECT 'members' AS table_name, 'length' AS rule, 'first_name' AS column_name, CAST(member_id AS VARCHAR) AS row_key FROM members WHERE length(rtrim(first_name)) > 50
UNION ALL
SELECT 'members' AS table_name, 'length' AS rule, 'last_name' AS column_name, CAST(member_id AS VARCHAR) AS row_key FROM members WHERE length(rtrim(last_name)) > 50
UNION ALL
SELECT 'members' AS table_name, 'length' AS rule, 'user_name' AS column_name, CAST(member_id AS VARCHAR) AS row_key FROM members WHERE length(rtrim(user_name)) > 50
UNION ALL
SELECT 'members' AS table_name, 'length' AS rule, 'salt' AS column_name, CAST(member_id AS VARCHAR) AS row_key FROM members WHERE length(rtrim(salt)) > 36
UNION ALL
SELECT 'members' AS table_name, 'length' AS rule, 'email' AS column_name, CAST(member_id AS VARCHAR) AS row_key FROM members WHERE length(rtrim(email)) > 100
UNION ALL
SELECT 'members' AS table_name, 'length' AS rule, 'telephone' AS column_name, CAST(member_id AS VARCHAR) AS row_key FROM members WHERE length(rtrim(telephone)) > 20
UNION ALL
SELECT 'member_exit' AS table_name, 'length' AS rule, 'first_name' AS column_name, CAST(member_id AS VARCHAR) AS row_key FROM member_exit WHERE length(rtrim(first_name)) > 50
UNION ALL
SELECT 'member_exit' AS table_name, 'length' AS rule, 'last_name' AS column_name, CAST(member_id AS VARCHAR) AS row_key FROM member_exit WHERE length(rtrim(last_name)) > 50
UNION ALL
SELECT 'member_exit' AS table_name, 'length' AS rule, 'user_name' AS column_name, CAST(member_id AS VARCHAR) AS row_key FROM member_exit WHERE length(rtrim(user_name)) > 50
UNION ALL
SELECT 'member_exit' AS table_name, 'length' AS rule, 'email' AS column_name, CAST(member_id AS VARCHAR) AS row_key FROM member_exit WHERE length(rtrim(email)) > 100
UNION ALL
SELECT 'member_exit' AS table_name, 'length' AS rule, 'telephone' AS column_name, CAST(member_id AS VARCHAR) AS row_key FROM member_exit WHERE length(rtrim(telephone)) > 20
UNION ALL
SELECT 'item_type' AS table_name, 'length' AS rule, 'item_type' AS column_name, CAST(type_id AS VARCHAR) AS row_key FROM item_type WHERE length(rtrim(item_type)) > 20
UNION ALL
SELECT 'author' AS table_name, 'length' AS rule, 'author_first_name' AS column_name, CAST(author_id AS VARCHAR) AS row_key FROM author WHERE length(rtrim(author_first_name)) > 50
UNION ALL
SELECT 'author' AS table_name, 'length' AS rule, 'author_last_name' AS column_name, CAST(author_id AS VARCHAR) AS row_key FROM author WHERE length(rtrim(author_last_name)) > 50
UNION ALL
SELECT 'catalogue_item' AS table_name, 'length' AS rule, 'title' AS column_name, CAST(item_id AS VARCHAR) AS row_key FROM catalogue_item WHERE length(rtrim(title)) > 100
UNION ALL
SELECT 'catalogue_item' AS table_name, 'length' AS rule, 'isbn' AS column_name, CAST(item_id AS VARCHAR) AS row_key FROM catalogue_item WHERE length(rtrim(isbn)) > 20
UNION ALL
SELECT 'catalogue_item' AS table_name, 'length' AS rule, 'current_status' AS column_name, CAST(item_id AS VARCHAR) AS row_key FROM catalogue_item WHERE length(rtrim(current_status)) > 20
UNION ALL
SELECT 'payment' AS table_name, 'length' AS rule, 'method' AS column_name, CAST(payment_id AS VARCHAR) AS row_key FROM payment WHERE length(rtrim(method)) > 4
)
