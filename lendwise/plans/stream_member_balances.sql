-- Per member in the merged loans or payments: fees ended before 2026-11-20 12:00, paid, balance.
WITH lw AS (
  SELECT * FROM (SELECT DISTINCT * FROM loan_changes)
  QUALIFY row_number() OVER (PARTITION BY loan_id ORDER BY seq DESC) = 1),
ml AS (
  SELECT loan_id, member_id, item_id, loan_start, loan_due, loan_end, overdue_fee FROM lw
  UNION ALL
  SELECT DISTINCT loan_id, member_id, item_id, loan_start, loan_due, loan_end, overdue_fee FROM loans b
  WHERE NOT EXISTS (SELECT 1 FROM lw WHERE lw.loan_id = b.loan_id)),
pw AS (
  SELECT * FROM (SELECT DISTINCT * FROM payment_changes)
  QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY seq DESC) = 1),
mp AS (
  SELECT payment_id, member_id, amount_paid FROM pw
  UNION ALL
  SELECT payment_id, member_id, amount_paid FROM payment b
  WHERE NOT EXISTS (SELECT 1 FROM pw WHERE pw.payment_id = b.payment_id)),
f AS (SELECT member_id, sum(CASE WHEN loan_end IS NOT NULL AND loan_end > loan_start THEN CAST(greatest(date_diff('day', loan_due, loan_end), 0) * 10 AS DECIMAL(19,4)) ELSE overdue_fee END) AS t FROM ml
      WHERE CAST(loan_end AS TIMESTAMP) < TIMESTAMP '2026-11-20 12:00:00' GROUP BY member_id),
pay AS (SELECT member_id, sum(amount_paid) AS paid FROM mp GROUP BY member_id),
m AS (SELECT member_id FROM ml UNION SELECT member_id FROM mp)
SELECT m.member_id, CAST(coalesce(f.t, 0) AS DECIMAL(19,4)) AS total_fine,
       CAST(coalesce(pay.paid, 0) AS DECIMAL(19,4)) AS amount_paid,
       CAST(coalesce(f.t, 0) - coalesce(pay.paid, 0) AS DECIMAL(19,4)) AS balance
FROM m LEFT JOIN f ON f.member_id = m.member_id LEFT JOIN pay ON pay.member_id = m.member_id
WHERE m.member_id IS NOT NULL
