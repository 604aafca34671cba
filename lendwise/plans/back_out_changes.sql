-- Both feeds merged and the ledger computed twice: with all changes (w = 1), and without those
-- that arrived from 2026-12-10 to before 2026-12-12 (w = 0).
WITH lc AS (
  SELECT DISTINCT 1 AS w, * FROM loan_changes UNION ALL
  SELECT DISTINCT 0 AS w, * FROM loan_changes
  WHERE NOT coalesce(ingested_at >= '2026-12-10' AND ingested_at < '2026-12-12', false)),
pc AS (
  SELECT DISTINCT 1 AS w, * FROM payment_changes UNION ALL
  SELECT DISTINCT 0 AS w, * FROM payment_changes
  WHERE NOT coalesce(ingested_at >= '2026-12-10' AND ingested_at < '2026-12-12', false)),
lw AS (SELECT * FROM lc QUALIFY row_number() OVER (PARTITION BY w, loan_id ORDER BY seq DESC) = 1),
pw AS (SELECT * FROM pc QUALIFY row_number() OVER (PARTITION BY w, payment_id ORDER BY seq DESC) = 1),
lm AS (
  SELECT w, loan_id, member_id, item_id, loan_start, loan_due, loan_end, overdue_fee FROM lw UNION ALL
  SELECT DISTINCT v.w, b.* FROM loans b, (VALUES (0), (1)) v(w)
  WHERE NOT EXISTS (SELECT 1 FROM lw WHERE lw.w = v.w AND lw.loan_id = b.loan_id)),
l AS (
  SELECT * REPLACE (CASE WHEN loan_end > loan_start
    THEN CAST(greatest(date_diff('day', loan_due, loan_end), 0) * 10 AS DECIMAL(19,4)) ELSE overdue_fee END AS overdue_fee) FROM lm),
p AS (
  SELECT w, payment_id, member_id, payment_date, payment_time, amount_paid, method FROM pw UNION ALL
  SELECT v.w, b.payment_id, b.member_id, b.payment_date, b.payment_time, b.amount_paid, b.method FROM payment b, (VALUES (0), (1)) v(w)
  WHERE NOT EXISTS (SELECT 1 FROM pw WHERE pw.w = v.w AND pw.payment_id = b.payment_id)),
f AS (SELECT w, member_id, sum(overdue_fee) AS t FROM l WHERE loan_end < DATE '2027-01-01' GROUP BY ALL),
s AS (SELECT w, member_id, sum(amount_paid) AS t FROM p GROUP BY ALL),
a AS (
  SELECT v.w, a.fine_id, coalesce(f.t, 0) AS total, coalesce(s.t, 0) AS paid
  FROM fine_account a CROSS JOIN (VALUES (0), (1)) v(w)
  LEFT JOIN f ON f.w = v.w AND f.member_id = a.member_id
  LEFT JOIN s ON s.w = v.w AND s.member_id = a.member_id),
e AS (
  SELECT w, 'loan' AS entity, loan_id AS entity_id, overdue_fee AS amount,
         CAST((member_id, item_id, loan_start, loan_due, loan_end, overdue_fee) AS VARCHAR) AS vals FROM l UNION ALL
  SELECT w, 'payment', payment_id, amount_paid,
         CAST((member_id, payment_date, payment_time, amount_paid, method) AS VARCHAR) FROM p UNION ALL
  SELECT w, 'fine_account', fine_id, total - paid, CAST((total, paid) AS VARCHAR) FROM a)
SELECT x.entity, x.entity_id, CASE WHEN y.entity_id IS NULL THEN 'removed' ELSE 'restored' END AS action,
       CAST(x.amount AS DECIMAL(19,4)) AS amount_before, CAST(y.amount AS DECIMAL(19,4)) AS amount_after
FROM (SELECT * FROM e WHERE w = 1) x
LEFT JOIN (SELECT * FROM e WHERE w = 0) y ON y.entity = x.entity AND y.entity_id = x.entity_id
WHERE x.vals IS DISTINCT FROM y.vals
