-- Loans after the whole feed (highest seq wins), every fee under the rule at rate 10.
WITH lw AS (
  SELECT * FROM (SELECT DISTINCT * FROM loan_changes)
  QUALIFY row_number() OVER (PARTITION BY loan_id ORDER BY seq DESC) = 1),
ml AS (
  SELECT loan_id, member_id, item_id, loan_start, loan_due, loan_end, overdue_fee FROM lw
  UNION ALL
  SELECT DISTINCT loan_id, member_id, item_id, loan_start, loan_due, loan_end, overdue_fee FROM loans b
  WHERE NOT EXISTS (SELECT 1 FROM lw WHERE lw.loan_id = b.loan_id))
SELECT loan_id, member_id, item_id, loan_start, loan_due, loan_end, CASE WHEN loan_end IS NOT NULL AND loan_end > loan_start THEN CAST(greatest(date_diff('day', loan_due, loan_end), 0) * 10 AS DECIMAL(19,4)) ELSE overdue_fee END AS overdue_fee FROM ml
