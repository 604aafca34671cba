-- Fine accounts after the whole payment feed: stored total minus merged payments.
WITH pw AS (
  SELECT * FROM (SELECT DISTINCT * FROM payment_changes)
  QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY seq DESC) = 1),
mp AS (
  SELECT payment_id, member_id, amount_paid FROM pw
  UNION ALL
  SELECT payment_id, member_id, amount_paid FROM payment b
  WHERE NOT EXISTS (SELECT 1 FROM pw WHERE pw.payment_id = b.payment_id)),
pay AS (SELECT member_id, sum(amount_paid) AS paid FROM mp GROUP BY member_id)
SELECT a.fine_id, a.member_id, CAST(a.total_fine AS DECIMAL(19,4)) AS total_fine,
       CAST(coalesce(pay.paid, 0) AS DECIMAL(19,4)) AS amount_paid,
       CAST(a.total_fine - coalesce(pay.paid, 0) AS DECIMAL(19,4)) AS outstanding_debt
FROM fine_account a LEFT JOIN pay ON pay.member_id = a.member_id
