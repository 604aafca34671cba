-- Loans after the feed: per loan id the highest-seq change wins, other loans keep their row.
WITH w AS (
  SELECT * FROM (SELECT DISTINCT * FROM loan_changes)
  QUALIFY row_number() OVER (PARTITION BY loan_id ORDER BY seq DESC) = 1)
SELECT loan_id, member_id, item_id, loan_start, loan_due, loan_end, overdue_fee FROM w
UNION ALL
SELECT DISTINCT loan_id, member_id, item_id, loan_start, loan_due, loan_end, overdue_fee FROM loans b
WHERE NOT EXISTS (SELECT 1 FROM w WHERE w.loan_id = b.loan_id)
