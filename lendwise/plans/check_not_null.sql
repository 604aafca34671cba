-- Rows whose required column is null, one row per table, column and key.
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
