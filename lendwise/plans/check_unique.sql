-- Repeated keys and unique values (text lower-cased, trailing blanks removed), and reused archived ids.
SELECT table_name, rule, column_name, row_key, CAST(occurrences AS BIGINT) AS occurrences FROM (
SELECT 'member_address' AS table_name, 'primary_key' AS rule, 'address_id' AS column_name, CAST(address_id AS VARCHAR) AS row_key, count(*) AS occurrences FROM member_address WHERE address_id IS NOT NULL GROUP BY address_id HAVING count(*) > 1
UNION ALL
SELECT 'members' AS table_name, 'primary_key' AS rule, 'member_id' AS column_name, CAST(member_id AS VARCHAR) AS row_key, count(*) AS occurrences FROM members WHERE member_id IS NOT NULL GROUP BY member_id HAVING count(*) > 1
UNION ALL
SELECT 'member_exit' AS table_name, 'primary_key' AS rule, 'member_id' AS column_name, CAST(member_id AS VARCHAR) AS row_key, count(*) AS occurrences FROM member_exit WHERE member_id IS NOT NULL GROUP BY member_id HAVING count(*) > 1
UNION ALL
SELECT 'item_type' AS table_name, 'primary_key' AS rule, 'type_id' AS column_name, CAST(type_id AS VARCHAR) AS row_key, count(*) AS occurrences FROM item_type WHERE type_id IS NOT NULL GROUP BY type_id HAVING count(*) > 1
UNION ALL
SELECT 'author' AS table_name, 'primary_key' AS rule, 'author_id' AS column_name, CAST(author_id AS VARCHAR) AS row_key, count(*) AS occurrences FROM author WHERE author_id IS NOT NULL GROUP BY author_id HAVING count(*) > 1
UNION ALL
SELECT 'catalogue_item' AS table_name, 'primary_key' AS rule, 'item_id' AS column_name, CAST(item_id AS VARCHAR) AS row_key, count(*) AS occurrences FROM catalogue_item WHERE item_id IS NOT NULL GROUP BY item_id HAVING count(*) > 1
UNION ALL
SELECT 'loans' AS table_name, 'primary_key' AS rule, 'loan_id' AS column_name, CAST(loan_id AS VARCHAR) AS row_key, count(*) AS occurrences FROM loans WHERE loan_id IS NOT NULL GROUP BY loan_id HAVING count(*) > 1
UNION ALL
SELECT 'fine_account' AS table_name, 'primary_key' AS rule, 'fine_id' AS column_name, CAST(fine_id AS VARCHAR) AS row_key, count(*) AS occurrences FROM fine_account WHERE fine_id IS NOT NULL GROUP BY fine_id HAVING count(*) > 1
UNION ALL
SELECT 'payment' AS table_name, 'primary_key' AS rule, 'payment_id' AS column_name, CAST(payment_id AS VARCHAR) AS row_key, count(*) AS occurrences FROM payment WHERE payment_id IS NOT NULL GROUP BY payment_id HAVING count(*) > 1
UNION ALL
SELECT 'members' AS table_name, 'unique' AS rule, 'user_name' AS column_name, lower(rtrim(user_name)) AS row_key, count(*) AS occurrences FROM members WHERE user_name IS NOT NULL GROUP BY lower(rtrim(user_name)) HAVING count(*) > 1
UNION ALL
SELECT 'members' AS table_name, 'unique' AS rule, 'email' AS column_name, lower(rtrim(email)) AS row_key, count(*) AS occurrences FROM members WHERE email IS NOT NULL GROUP BY lower(rtrim(email)) HAVING count(*) > 1
UNION ALL
SELECT 'member_exit' AS table_name, 'unique' AS rule, 'email' AS column_name, lower(rtrim(email)) AS row_key, count(*) AS occurrences FROM member_exit WHERE email IS NOT NULL GROUP BY lower(rtrim(email)) HAVING count(*) > 1
UNION ALL
SELECT 'member_exit' AS table_name, 'archived_id_reused' AS rule, 'member_id' AS column_name, CAST(a.member_id AS VARCHAR) AS row_key, a.n + b.n AS occurrences FROM (SELECT member_id, count(*) AS n FROM members WHERE member_id IS NOT NULL GROUP BY member_id) a JOIN (SELECT member_id, count(*) AS n FROM member_exit WHERE member_id IS NOT NULL GROUP BY member_id) b ON a.member_id = b.member_id
)
