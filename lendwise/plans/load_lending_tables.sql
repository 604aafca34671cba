-- Per base table: rows read, distinct rows, distinct rows breaking a column rule, rows written.
SELECT table_name, CAST(rows_read AS BIGINT) AS rows_read, CAST(rows_distinct AS BIGINT) AS rows_distinct,
       CAST(rows_rejected AS BIGINT) AS rows_rejected, CAST(rows_distinct - rows_rejected AS BIGINT) AS rows_written
FROM (
SELECT 'member_address' AS table_name, (SELECT count(*) FROM member_address) AS rows_read,
       count(*) AS rows_distinct, count(*) FILTER (WHERE coalesce(address_id IS NULL OR address1 IS NULL OR address2 IS NULL OR state IS NULL OR postcode IS NULL OR length(rtrim(address1)) > 100 OR length(rtrim(address2)) > 100 OR length(rtrim(state)) > 50 OR length(rtrim(postcode)) > 7, false)) AS rows_rejected
FROM (SELECT DISTINCT * FROM member_address)
UNION ALL
SELECT 'members' AS table_name, (SELECT count(*) FROM members) AS rows_read,
       count(*) AS rows_distinct, count(*) FILTER (WHERE coalesce(member_id IS NULL OR first_name IS NULL OR last_name IS NULL OR date_of_birth IS NULL OR user_name IS NULL OR password_hash IS NULL OR address_id IS NULL OR length(rtrim(first_name)) > 50 OR length(rtrim(last_name)) > 50 OR length(rtrim(user_name)) > 50 OR length(rtrim(salt)) > 36 OR length(rtrim(email)) > 100 OR length(rtrim(telephone)) > 20 OR (email IS NOT NULL AND NOT (email LIKE '%_@_%._%')), false)) AS rows_rejected
FROM (SELECT DISTINCT * FROM members)
UNION ALL
SELECT 'member_exit' AS table_name, (SELECT count(*) FROM member_exit) AS rows_read,
       count(*) AS rows_distinct, count(*) FILTER (WHERE coalesce(member_id IS NULL OR first_name IS NULL OR last_name IS NULL OR date_of_birth IS NULL OR user_name IS NULL OR password_hash IS NULL OR address_id IS NULL OR end_date IS NULL OR length(rtrim(first_name)) > 50 OR length(rtrim(last_name)) > 50 OR length(rtrim(user_name)) > 50 OR length(rtrim(email)) > 100 OR length(rtrim(telephone)) > 20 OR (email IS NOT NULL AND NOT (email LIKE '%_@_%._%')), false)) AS rows_rejected
FROM (SELECT DISTINCT * FROM member_exit)
UNION ALL
SELECT 'item_type' AS table_name, (SELECT count(*) FROM item_type) AS rows_read,
       count(*) AS rows_distinct, count(*) FILTER (WHERE coalesce(type_id IS NULL OR item_type IS NULL OR length(rtrim(item_type)) > 20 OR lower(rtrim(item_type)) NOT IN ('book', 'journal', 'dvd', 'other media'), false)) AS rows_rejected
FROM (SELECT DISTINCT * FROM item_type)
UNION ALL
SELECT 'author' AS table_name, (SELECT count(*) FROM author) AS rows_read,
       count(*) AS rows_distinct, count(*) FILTER (WHERE coalesce(author_id IS NULL OR author_first_name IS NULL OR author_last_name IS NULL OR length(rtrim(author_first_name)) > 50 OR length(rtrim(author_last_name)) > 50, false)) AS rows_rejected
FROM (SELECT DISTINCT * FROM author)
UNION ALL
SELECT 'catalogue_item' AS table_name, (SELECT count(*) FROM catalogue_item) AS rows_read,
       count(*) AS rows_distinct, count(*) FILTER (WHERE coalesce(item_id IS NULL OR title IS NULL OR author_id IS NULL OR type_id IS NULL OR published_year IS NULL OR date_added IS NULL OR current_status IS NULL OR length(rtrim(title)) > 100 OR length(rtrim(isbn)) > 20 OR length(rtrim(current_status)) > 20, false)) AS rows_rejected
FROM (SELECT DISTINCT * FROM catalogue_item)
UNION ALL
SELECT 'loans' AS table_name, (SELECT count(*) FROM loans) AS rows_read,
       count(*) AS rows_distinct, count(*) FILTER (WHERE coalesce(loan_id IS NULL OR member_id IS NULL OR item_id IS NULL OR loan_start IS NULL OR loan_due IS NULL OR overdue_fee IS NULL, false)) AS rows_rejected
FROM (SELECT DISTINCT * FROM loans)
UNION ALL
SELECT 'fine_account' AS table_name, (SELECT count(*) FROM fine_account) AS rows_read,
       count(*) AS rows_distinct, count(*) FILTER (WHERE coalesce(fine_id IS NULL OR member_id IS NULL OR total_fine IS NULL OR amount_paid IS NULL OR outstanding_debt IS NULL, false)) AS rows_rejected
FROM (SELECT DISTINCT * FROM fine_account)
UNION ALL
SELECT 'payment' AS table_name, (SELECT count(*) FROM payment) AS rows_read,
       count(*) AS rows_distinct, count(*) FILTER (WHERE coalesce(payment_id IS NULL OR member_id IS NULL OR payment_date IS NULL OR amount_paid IS NULL OR method IS NULL OR length(rtrim(method)) > 4, false)) AS rows_rejected
FROM (SELECT DISTINCT * FROM payment)
)
