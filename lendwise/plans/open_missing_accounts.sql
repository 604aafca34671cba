-- New accounts for members without one who owe a fee (rate 10, as of 2026-11-20 12:00)
-- or have paid, numbered after the highest fine id in member order.
WITH l AS (SELECT DISTINCT * FROM loans),
p AS (SELECT member_id, CASE WHEN loan_end IS NOT NULL AND loan_end > loan_start THEN CAST(greatest(date_diff('day', loan_due, loan_end), 0) * 10 AS DECIMAL(19,4)) ELSE overdue_fee END AS fee FROM l
      WHERE CAST(loan_end AS TIMESTAMP) < TIMESTAMP '2026-11-20 12:00:00'),
f AS (SELECT member_id, sum(fee) AS t, max(CASE WHEN fee > 0 THEN 1 ELSE 0 END) AS has_fee
      FROM p GROUP BY member_id),
pay AS (SELECT member_id, sum(amount_paid) AS paid, count(*) AS n FROM payment GROUP BY member_id),
c AS (
  SELECT m.member_id, coalesce(f.t, 0) AS t, coalesce(pay.paid, 0) AS paid
  FROM members m
  LEFT JOIN f ON f.member_id = m.member_id
  LEFT JOIN pay ON pay.member_id = m.member_id
  WHERE NOT EXISTS (SELECT 1 FROM fine_account a WHERE a.member_id = m.member_id)
    AND (f.has_fee = 1 OR pay.n > 0))
SELECT CAST((SELECT coalesce(max(fine_id), 0) FROM fine_account) + row_number() OVER (ORDER BY member_id) AS BIGINT) AS fine_id,
       member_id, CAST(t AS DECIMAL(19,4)) AS total_fine, CAST(paid AS DECIMAL(19,4)) AS amount_paid,
       CAST(t - paid AS DECIMAL(19,4)) AS outstanding_debt
FROM c
