-- Child rows whose non-null reference has no parent row.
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
