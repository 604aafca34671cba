-- Violations per table, rule and column over every integrity rule.
WITH v AS (
SELECT DISTINCT * FROM (
SELECT 'member_address' AS table_name, 'not_null' AS rule, 'address_id' AS column_name, CAST(address_id AS VARCHAR) AS row_key FROM member_address WHERE address_id IS NULL
UNION ALL
SELECT 'member_address' AS table_name, 'not_null' AS rule, 'address1' AS column_name, CAST(address_id AS VARCHAR) AS row_key FROM member_address WHERE address1 IS NULL
UNION ALL
SELECT 'member_address' AS table_name, 'not_null' AS rule, 'address2' AS column_name, CAST(address_id AS VARCHAR) AS row_key FROM member_address WHERE address2 IS NULL
UNION ALL
SELECT 'member_address' AS table_name, 'not_null' AS rule, 'state' AS column_name, CAST(address_id AS VARCHAR) AS row_key FROM member_address WHERE state IS NULL
UNION ALL
SELECT 'member_address' AS table_name, 'not_null' AS rule, 'postcode' AS column_name, CAST(address_id AS VARCHAR) AS row_key FROM member_address WHERE postcode IS NULL
UNION ALL
SELECT 'members' AS table_name, 'not_null' AS rule, 'member_id' AS column_name, CAST(member_id AS VARCHAR) AS row_key FROM members WHERE member_id IS NULL
UNION ALL
SELECT 'members' AS table_name, 'not_null' AS rule, 'first_name' AS column_name, CAST(member_id AS VARCHAR) AS row_key FROM members WHERE first_name IS NULL
UNION ALL
SELECT 'members' AS table_name, 'not_null' AS rule, 'last_name' AS column_name, CAST(member_id AS VARCHAR) AS row_key FROM members WHERE last_name IS NULL
UNION ALL
SELECT 'members' AS table_name, 'not_null' AS rule, 'date_of_birth' AS column_name, CAST(member_id AS VARCHAR) AS row_key FROM members WHERE date_of_birth IS NULL
UNION ALL
SELECT 'members' AS table_name, 'not_null' AS rule, 'user_name' AS column_name, CAST(member_id AS VARCHAR) AS row_key FROM members WHERE user_name IS NULL
UNION ALL
SELECT 'members' AS table_name, 'not_null' AS rule, 'password_hash' AS column_name, CAST(member_id AS VARCHAR) AS row_key FROM members WHERE password_hash IS NULL
UNION ALL
SELECT 'members' AS table_name, 'not_null' AS rule, 'address_id' AS column_name, CAST(member_id AS VARCHAR) AS row_key FROM members WHERE address_id IS NULL
UNION ALL
SELECT 'member_exit' AS table_name, 'not_null' AS rule, 'member_id' AS column_name, CAST(member_id AS VARCHAR) AS row_key FROM member_exit WHERE member_id IS NULL
UNION ALL
SELECT 'member_exit' AS table_name, 'not_null' AS rule, 'first_name' AS column_name, CAST(member_id AS VARCHAR) AS row_key FROM member_exit WHERE first_name IS NULL
UNION ALL
SELECT 'member_exit' AS table_name, 'not_null' AS rule, 'last_name' AS column_name, CAST(member_id AS VARCHAR) AS row_key FROM member_exit WHERE last_name IS NULL
UNION ALL
SELECT 'member_exit' AS table_name, 'not_null' AS rule, 'date_of_birth' AS column_name, CAST(member_id AS VARCHAR) AS row_key FROM member_exit WHERE date_of_birth IS NULL
UNION ALL
SELECT 'member_exit' AS table_name, 'not_null' AS rule, 'user_name' AS column_name, CAST(member_id AS VARCHAR) AS row_key FROM member_exit WHERE user_name IS NULL
UNION ALL
SELECT 'member_exit' AS table_name, 'not_null' AS rule, 'password_hash' AS column_name, CAST(member_id AS VARCHAR) AS row_key FROM member_exit WHERE password_hash IS NULL
UNION ALL
SELECT 'member_exit' AS table_name, 'not_null' AS rule, 'address_id' AS column_name, CAST(member_id AS VARCHAR) AS row_key FROM member_exit WHERE address_id IS NULL
UNION ALL
SELECT 'member_exit' AS table_name, 'not_null' AS rule, 'end_date' AS column_name, CAST(member_id AS VARCHAR) AS row_key FROM member_exit WHERE end_date IS NULL
UNION ALL
SELECT 'item_type' AS table_name, 'not_null' AS rule, 'type_id' AS column_name, CAST(type_id AS VARCHAR) AS row_key FROM item_type WHERE type_id IS NULL
UNION ALL
SELECT 'item_type' AS table_name, 'not_null' AS rule, 'item_type' AS column_name, CAST(type_id AS VARCHAR) AS row_key FROM item_type WHERE item_type IS NULL
UNION ALL
SELECT 'author' AS table_name, 'not_null' AS rule, 'author_id' AS column_name, CAST(author_id AS VARCHAR) AS row_key FROM author WHERE author_id IS NULL
UNION ALL
SELECT 'author' AS table_name, 'not_null' AS rule, 'author_first_name' AS column_name, CAST(author_id AS VARCHAR) AS row_key FROM author WHERE author_first_name IS NULL
UNION ALL
SELECT 'author' AS table_name, 'not_null' AS rule, 'author_last_name' AS column_name, CAST(author_id AS VARCHAR) AS row_key FROM author WHERE author_last_name IS NULL
UNION ALL
SELECT 'catalogue_item' AS table_name, 'not_null' AS rule, 'item_id' AS column_name, CAST(item_id AS VARCHAR) AS row_key FROM catalogue_item WHERE item_id IS NULL
UNION ALL
SELECT 'catalogue_item' AS table_name, 'not_null' AS rule, 'title' AS column_name, CAST(item_id AS VARCHAR) AS row_key FROM catalogue_item WHERE title IS NULL
UNION ALL
SELECT 'catalogue_item' AS table_name, 'not_null' AS rule, 'author_id' AS column_name, CAST(item_id AS VARCHAR) AS row_key FROM catalogue_item WHERE author_id IS NULL
UNION ALL
SELECT 'catalogue_item' AS table_name, 'not_null' AS rule, 'type_id' AS column_name, CAST(item_id AS VARCHAR) AS row_key FROM catalogue_item WHERE type_id IS NULL
UNION ALL
SELECT 'catalogue_item' AS table_name, 'not_null' AS rule, 'published_year' AS column_name, CAST(item_id AS VARCHAR) AS row_key FROM catalogue_item WHERE published_year IS NULL
UNION ALL
SELECT 'catalogue_item' AS table_name, 'not_null' AS rule, 'date_added' AS column_name, CAST(item_id AS VARCHAR) AS row_key FROM catalogue_item WHERE date_added IS NULL
UNION ALL
SELECT 'catalogue_item' AS table_name, 'not_null' AS rule, 'current_status' AS column_name, CAST(item_id AS VARCHAR) AS row_key FROM catalogue_item WHERE current_status IS NULL
UNION ALL
SELECT 'loans' AS table_name, 'not_null' AS rule, 'loan_id' AS column_name, CAST(loan_id AS VARCHAR) AS row_key FROM loans WHERE loan_id IS NULL
UNION ALL
SELECT 'loans' AS table_name, 'not_null' AS rule, 'member_id' AS column_name, CAST(loan_id AS VARCHAR) AS row_key FROM loans WHERE member_id IS NULL
UNION ALL
SELECT 'loans' AS table_name, 'not_null' AS rule, 'item_id' AS column_name, CAST(loan_id AS VARCHAR) AS row_key FROM loans WHERE item_id IS NULL
UNION ALL
SELECT 'loans' AS table_name, 'not_null' AS rule, 'loan_start' AS column_name, CAST(loan_id AS VARCHAR) AS row_key FROM loans WHERE loan_start IS NULL
UNION ALL
SELECT 'loans' AS table_name, 'not_null' AS rule, 'loan_due' AS column_name, CAST(loan_id AS VARCHAR) AS row_key FROM loans WHERE loan_due IS NULL
UNION ALL
SELECT 'loans' AS table_name, 'not_null' AS rule, 'overdue_fee' AS column_name, CAST(loan_id AS VARCHAR) AS row_key FROM loans WHERE overdue_fee IS NULL
UNION ALL
SELECT 'fine_account' AS table_name, 'not_null' AS rule, 'fine_id' AS column_name, CAST(fine_id AS VARCHAR) AS row_key FROM fine_account WHERE fine_id IS NULL
UNION ALL
SELECT 'fine_account' AS table_name, 'not_null' AS rule, 'member_id' AS column_name, CAST(fine_id AS VARCHAR) AS row_key FROM fine_account WHERE member_id IS NULL
UNION ALL
SELECT 'fine_account' AS table_name, 'not_null' AS rule, 'total_fine' AS column_name, CAST(fine_id AS VARCHAR) AS row_key FROM fine_account WHERE total_fine IS NULL
UNION ALL
SELECT 'fine_account' AS table_name, 'not_null' AS rule, 'amount_paid' AS column_name, CAST(fine_id AS VARCHAR) AS row_key FROM fine_account WHERE amount_paid IS NULL
UNION ALL
SELECT 'fine_account' AS table_name, 'not_null' AS rule, 'outstanding_debt' AS column_name, CAST(fine_id AS VARCHAR) AS row_key FROM fine_account WHERE outstanding_debt IS NULL
UNION ALL
SELECT 'payment' AS table_name, 'not_null' AS rule, 'payment_id' AS column_name, CAST(payment_id AS VARCHAR) AS row_key FROM payment WHERE payment_id IS NULL
UNION ALL
SELECT 'payment' AS table_name, 'not_null' AS rule, 'member_id' AS column_name, CAST(payment_id AS VARCHAR) AS row_key FROM payment WHERE member_id IS NULL
UNION ALL
SELECT 'payment' AS table_name, 'not_null' AS rule, 'payment_date' AS column_name, CAST(payment_id AS VARCHAR) AS row_key FROM payment WHERE payment_date IS NULL
UNION ALL
SELECT 'payment' AS table_name, 'not_null' AS rule, 'amount_paid' AS column_name, CAST(payment_id AS VARCHAR) AS row_key FROM payment WHERE amount_paid IS NULL
UNION ALL
SELECT 'payment' AS table_name, 'not_null' AS rule, 'method' AS column_name, CAST(payment_id AS VARCHAR) AS row_key FROM payment WHERE method IS NULL
)
UNION ALL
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
UNION ALL
SELECT 'members' AS table_name, 'pattern' AS rule, 'email' AS column_name, CAST(member_id AS VARCHAR) AS row_key
FROM members WHERE email IS NOT NULL AND NOT (email LIKE '%_@_%._%')
UNION ALL
SELECT 'member_exit', 'pattern', 'email', CAST(member_id AS VARCHAR)
FROM member_exit WHERE email IS NOT NULL AND NOT (email LIKE '%_@_%._%')
UNION ALL
SELECT DISTINCT 'item_type' AS table_name, 'domain' AS rule, 'item_type' AS column_name, CAST(type_id AS VARCHAR) AS row_key
FROM item_type WHERE lower(rtrim(item_type)) NOT IN ('book', 'journal', 'dvd', 'other media')
UNION ALL
SELECT table_name, rule, column_name, row_key FROM (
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
)
UNION ALL
SELECT table_name, rule, column_name, row_key FROM (
SELECT DISTINCT * FROM (
SELECT 'members' AS table_name, 'foreign_key' AS rule, 'address_id' AS column_name, CAST(x.member_id AS VARCHAR) AS row_key, x.address_id AS missing_id FROM members x WHERE x.address_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM member_address p WHERE p.address_id = x.address_id)
UNION ALL
SELECT 'member_exit' AS table_name, 'foreign_key' AS rule, 'address_id' AS column_name, CAST(x.member_id AS VARCHAR) AS row_key, x.address_id AS missing_id FROM member_exit x WHERE x.address_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM member_address p WHERE p.address_id = x.address_id)
UNION ALL
SELECT 'catalogue_item' AS table_name, 'foreign_key' AS rule, 'author_id' AS column_name, CAST(x.item_id AS VARCHAR) AS row_key, x.author_id AS missing_id FROM catalogue_item x WHERE x.author_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM author p WHERE p.author_id = x.author_id)
UNION ALL
SELECT 'catalogue_item' AS table_name, 'foreign_key' AS rule, 'type_id' AS column_name, CAST(x.item_id AS VARCHAR) AS row_key, x.type_id AS missing_id FROM catalogue_item x WHERE x.type_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM item_type p WHERE p.type_id = x.type_id)
UNION ALL
SELECT 'catalogue_item' AS table_name, 'foreign_key' AS rule, 'member_id' AS column_name, CAST(x.item_id AS VARCHAR) AS row_key, x.member_id AS missing_id FROM catalogue_item x WHERE x.member_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM members p WHERE p.member_id = x.member_id)
UNION ALL
SELECT 'loans' AS table_name, 'foreign_key' AS rule, 'member_id' AS column_name, CAST(x.loan_id AS VARCHAR) AS row_key, x.member_id AS missing_id FROM loans x WHERE x.member_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM members p WHERE p.member_id = x.member_id)
UNION ALL
SELECT 'loans' AS table_name, 'foreign_key' AS rule, 'item_id' AS column_name, CAST(x.loan_id AS VARCHAR) AS row_key, x.item_id AS missing_id FROM loans x WHERE x.item_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM catalogue_item p WHERE p.item_id = x.item_id)
UNION ALL
SELECT 'fine_account' AS table_name, 'foreign_key' AS rule, 'member_id' AS column_name, CAST(x.fine_id AS VARCHAR) AS row_key, x.member_id AS missing_id FROM fine_account x WHERE x.member_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM members p WHERE p.member_id = x.member_id)
UNION ALL
SELECT 'payment' AS table_name, 'foreign_key' AS rule, 'member_id' AS column_name, CAST(x.payment_id AS VARCHAR) AS row_key, x.member_id AS missing_id FROM payment x WHERE x.member_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM members p WHERE p.member_id = x.member_id)
)
)
)
SELECT table_name, rule, column_name, CAST(count(*) AS BIGINT) AS violations FROM v GROUP BY 1, 2, 3
