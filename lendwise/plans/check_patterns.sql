-- Emails without the shape x@y.z in current and archived members.
SELECT 'members' AS table_name, 'pattern' AS rule, 'email' AS column_name, CAST(member_id AS VARCHAR) AS row_key
FROM members WHERE email IS NOT NULL AND NOT (email LIKE '%_@_%._%')
UNION
SELECT 'member_exit', 'pattern', 'email', CAST(member_id AS VARCHAR)
FROM member_exit WHERE email IS NOT NULL AND NOT (email LIKE '%_@_%._%')
