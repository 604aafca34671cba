-- Requested exits of current members: archived on 2026-11-20 unless still referred to.
WITH req AS (SELECT DISTINCT member_id FROM desk_requests WHERE request_kind = 'exit' AND member_id IS NOT NULL),
cur AS (SELECT DISTINCT m.member_id FROM members m JOIN req ON req.member_id = m.member_id),
refs AS (
  SELECT member_id FROM loans WHERE member_id IS NOT NULL
  UNION SELECT member_id FROM catalogue_item WHERE member_id IS NOT NULL
  UNION SELECT member_id FROM fine_account WHERE member_id IS NOT NULL
  UNION SELECT member_id FROM payment WHERE member_id IS NOT NULL)
SELECT c.member_id,
       CASE WHEN r.member_id IS NULL THEN 'archived' ELSE 'blocked' END AS outcome,
       CASE WHEN r.member_id IS NULL THEN DATE '2026-11-20' END AS end_date
FROM cur c LEFT JOIN refs r ON r.member_id = c.member_id
