-- Requested exits and removals still referred to, per referring table with row counts.
WITH rm AS (SELECT DISTINCT member_id FROM members
            WHERE member_id IN (SELECT member_id FROM desk_requests WHERE request_kind = 'exit')),
ri AS (SELECT DISTINCT item_id FROM catalogue_item
       WHERE item_id IN (SELECT item_id FROM desk_requests WHERE request_kind = 'remove_item'))
SELECT 'member' AS entity, x.member_id AS key_id, 'loans' AS referenced_by, CAST(count(*) AS BIGINT) AS "references"
FROM loans x JOIN rm ON rm.member_id = x.member_id GROUP BY x.member_id
UNION ALL
SELECT 'member', x.member_id, 'catalogue_item', CAST(count(*) AS BIGINT)
FROM catalogue_item x JOIN rm ON rm.member_id = x.member_id GROUP BY x.member_id
UNION ALL
SELECT 'member', x.member_id, 'fine_account', CAST(count(*) AS BIGINT)
FROM fine_account x JOIN rm ON rm.member_id = x.member_id GROUP BY x.member_id
UNION ALL
SELECT 'member', x.member_id, 'payment', CAST(count(*) AS BIGINT)
FROM payment x JOIN rm ON rm.member_id = x.member_id GROUP BY x.member_id
UNION ALL
SELECT 'item', x.item_id, 'loans', CAST(count(*) AS BIGINT)
FROM loans x JOIN ri ON ri.item_id = x.item_id GROUP BY x.item_id
