-- Members after update requests: the highest request id per existing member sets five fields.
WITH r AS (SELECT DISTINCT * FROM desk_requests WHERE request_kind = 'update' AND member_id IS NOT NULL),
w AS (SELECT * FROM r QUALIFY row_number() OVER (PARTITION BY member_id ORDER BY request_id DESC) = 1)
SELECT m.member_id,
       CASE WHEN w.member_id IS NULL THEN m.first_name ELSE w.first_name END AS first_name,
       CASE WHEN w.member_id IS NULL THEN m.last_name ELSE w.last_name END AS last_name,
       CASE WHEN w.member_id IS NULL THEN m.date_of_birth ELSE w.date_of_birth END AS date_of_birth,
       m.user_name,
       CASE WHEN w.member_id IS NULL THEN m.email ELSE w.email END AS email,
       CASE WHEN w.member_id IS NULL THEN m.telephone ELSE w.telephone END AS telephone,
       m.address_id
FROM members m LEFT JOIN w ON w.member_id = m.member_id
