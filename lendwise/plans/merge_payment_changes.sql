-- Payments after the feed: per payment id the highest-seq change wins.
WITH w AS (
  SELECT * FROM (SELECT DISTINCT * FROM payment_changes)
  QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY seq DESC) = 1)
SELECT payment_id, member_id, payment_date, payment_time, amount_paid, method FROM w
UNION ALL
SELECT payment_id, member_id, payment_date, payment_time, amount_paid, method FROM payment b
WHERE NOT EXISTS (SELECT 1 FROM w WHERE w.payment_id = b.payment_id)
