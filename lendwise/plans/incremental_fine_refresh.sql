-- Merge both change feeds (highest seq wins), then refresh the accounts of members the
-- winning changes touch, before and after; other accounts keep their stored values.
WITH lw AS (
  SELECT * FROM (SELECT DISTINCT * FROM loan_changes)
  QUALIFY row_number() OVER (PARTITION BY loan_id ORDER BY seq DESC) = 1),
lb AS (SELECT DISTINCT * FROM loans),
ml AS (
  SELECT loan_id, member_id, loan_start, loan_due, loan_end, overdue_fee FROM lw
  UNION ALL
  SELECT loan_id, member_id, loan_start, loan_due, loan_end, overdue_fee FROM lb
  WHERE NOT EXISTS (SELECT 1 FROM lw WHERE lw.loan_id = lb.loan_id)),
pw AS (
  SELECT * FROM (SELECT DISTINCT * FROM payment_changes)
  QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY seq DESC) = 1),
mp AS (
  SELECT payment_id, member_id, amount_paid FROM pw
  UNION ALL
  SELECT payment_id, member_id, amount_paid FROM payment pb
  WHERE NOT EXISTS (SELECT 1 FROM pw WHERE pw.payment_id = pb.payment_id)),
touched AS (
  SELECT member_id FROM lw
  UNION SELECT lb.member_id FROM lb JOIN lw ON lw.loan_id = lb.loan_id
  UNION SELECT member_id FROM pw
  UNION SELECT pb.member_id FROM payment pb JOIN pw ON pw.payment_id = pb.payment_id),
p AS (SELECT member_id, loan_end, CASE WHEN loan_end IS NOT NULL AND loan_end > loan_start THEN CAST(greatest(date_diff('day', loan_due, loan_end), 0) * 10 AS DECIMAL(19,4)) ELSE overdue_fee END AS fee FROM ml),
f AS (SELECT member_id, sum(fee) AS t FROM p
      WHERE CAST(loan_end AS TIMESTAMP) < TIMESTAMP '2026-11-20 12:00:00' GROUP BY member_id),
pay AS (SELECT member_id, sum(amount_paid) AS paid FROM mp GROUP BY member_id)
SELECT a.fine_id, a.member_id,
       CASE WHEN a.member_id IN (SELECT member_id FROM touched)
            THEN CAST(coalesce(f.t, 0) AS DECIMAL(19,4)) ELSE a.total_fine END AS total_fine,
       CASE WHEN a.member_id IN (SELECT member_id FROM touched)
            THEN CAST(coalesce(pay.paid, 0) AS DECIMAL(19,4)) ELSE a.amount_paid END AS amount_paid,
       CASE WHEN a.member_id IN (SELECT member_id FROM touched)
            THEN CAST(coalesce(f.t, 0) - coalesce(pay.paid, 0) AS DECIMAL(19,4)) ELSE a.outstanding_debt END AS outstanding_debt
FROM fine_account a
LEFT JOIN f ON f.member_id = a.member_id
LEFT JOIN pay ON pay.member_id = a.member_id
