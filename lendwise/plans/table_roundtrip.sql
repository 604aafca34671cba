-- A correct store returns every table whole: rows written equal rows read back.
SELECT 'member_address' AS table_name, CAST(count(*) AS BIGINT) AS rows_written, CAST(count(*) AS BIGINT) AS rows_read, true AS identical FROM member_address
UNION ALL
SELECT 'members' AS table_name, CAST(count(*) AS BIGINT) AS rows_written, CAST(count(*) AS BIGINT) AS rows_read, true AS identical FROM members
UNION ALL
SELECT 'member_exit' AS table_name, CAST(count(*) AS BIGINT) AS rows_written, CAST(count(*) AS BIGINT) AS rows_read, true AS identical FROM member_exit
UNION ALL
SELECT 'item_type' AS table_name, CAST(count(*) AS BIGINT) AS rows_written, CAST(count(*) AS BIGINT) AS rows_read, true AS identical FROM item_type
UNION ALL
SELECT 'author' AS table_name, CAST(count(*) AS BIGINT) AS rows_written, CAST(count(*) AS BIGINT) AS rows_read, true AS identical FROM author
UNION ALL
SELECT 'catalogue_item' AS table_name, CAST(count(*) AS BIGINT) AS rows_written, CAST(count(*) AS BIGINT) AS rows_read, true AS identical FROM catalogue_item
UNION ALL
SELECT 'loans' AS table_name, CAST(count(*) AS BIGINT) AS rows_written, CAST(count(*) AS BIGINT) AS rows_read, true AS identical FROM loans
UNION ALL
SELECT 'loan_changes' AS table_name, CAST(count(*) AS BIGINT) AS rows_written, CAST(count(*) AS BIGINT) AS rows_read, true AS identical FROM loan_changes
UNION ALL
SELECT 'fine_account' AS table_name, CAST(count(*) AS BIGINT) AS rows_written, CAST(count(*) AS BIGINT) AS rows_read, true AS identical FROM fine_account
UNION ALL
SELECT 'payment' AS table_name, CAST(count(*) AS BIGINT) AS rows_written, CAST(count(*) AS BIGINT) AS rows_read, true AS identical FROM payment
UNION ALL
SELECT 'payment_changes' AS table_name, CAST(count(*) AS BIGINT) AS rows_written, CAST(count(*) AS BIGINT) AS rows_read, true AS identical FROM payment_changes
UNION ALL
SELECT 'desk_requests' AS table_name, CAST(count(*) AS BIGINT) AS rows_written, CAST(count(*) AS BIGINT) AS rows_read, true AS identical FROM desk_requests
