WITH named AS (
    SELECT DISTINCT member_id, min(member_id) OVER (PARTITION BY lower(rtrim(user_name, ' '))) AS survivor
    FROM members
    WHERE user_name IS NOT NULL
),
merged AS (SELECT survivor AS member_id, list(member_id ORDER BY member_id) AS merged_ids FROM named WHERE member_id > survivor GROUP BY survivor),
naming AS (SELECT member_id AS old_id, survivor FROM named)
SELECT m.member_id, m.merged_ids,
    (SELECT count(DISTINCT loan_id) FROM loans JOIN naming ON old_id = loans.member_id WHERE survivor = m.member_id) AS loans,
    (SELECT count(DISTINCT payment_id) FROM payment JOIN naming ON old_id = payment.member_id WHERE survivor = m.member_id) AS payments,
    (SELECT count(DISTINCT item_id) FROM catalogue_item i JOIN naming ON old_id = i.member_id WHERE survivor = m.member_id) AS items,
    (SELECT min(fine_id) FROM fine_account f JOIN naming ON old_id = f.member_id WHERE survivor = m.member_id) AS fine_id
FROM merged m
