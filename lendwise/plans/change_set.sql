-- Per touched loan: winning op, stored values before, values after, columns that changed.
WITH w AS (
  SELECT * FROM (SELECT DISTINCT * FROM loan_changes)
  QUALIFY row_number() OVER (PARTITION BY loan_id ORDER BY seq DESC) = 1),
b AS (SELECT DISTINCT loan_id, member_id, item_id, loan_start, loan_due, loan_end, overdue_fee FROM loans)
SELECT w.loan_id, w.op,
       CASE WHEN b.loan_id IS NULL THEN NULL ELSE
         {'member_id': b.member_id, 'item_id': b.item_id, 'loan_start': b.loan_start,
          'loan_due': b.loan_due, 'loan_end': b.loan_end, 'overdue_fee': b.overdue_fee} END AS before,
       {'member_id': w.member_id, 'item_id': w.item_id, 'loan_start': w.loan_start,
        'loan_due': w.loan_due, 'loan_end': w.loan_end, 'overdue_fee': w.overdue_fee} AS after,
       list_filter([
         CASE WHEN b.member_id IS DISTINCT FROM w.member_id THEN 'member_id' END,
         CASE WHEN b.item_id IS DISTINCT FROM w.item_id THEN 'item_id' END,
         CASE WHEN b.loan_start IS DISTINCT FROM w.loan_start THEN 'loan_start' END,
         CASE WHEN b.loan_due IS DISTINCT FROM w.loan_due THEN 'loan_due' END,
         CASE WHEN b.loan_end IS DISTINCT FROM w.loan_end THEN 'loan_end' END,
         CASE WHEN b.overdue_fee IS DISTINCT FROM w.overdue_fee THEN 'overdue_fee' END], lambda x: x IS NOT NULL) AS changed_columns
FROM w LEFT JOIN b ON b.loan_id = w.loan_id
