-- Per account: everything the member has paid.
WITH pay AS (SELECT member_id, sum(amount_paid) AS paid FROM payment GROUP BY member_id)
SELECT a.fine_id, a.member_id, CAST(coalesce(pay.paid, 0) AS DECIMAL(19,4)) AS amount_paid
FROM fine_account a LEFT JOIN pay ON pay.member_id = a.member_id
