-- Borrowers by month of first loan; per later calendar quarter (0 = the first), how many borrowed.
WITH d AS (SELECT DISTINCT member_id, loan_start FROM loans WHERE member_id IS NOT NULL AND loan_start IS NOT NULL),
f AS (SELECT member_id, min(loan_start) AS first_loan FROM d GROUP BY member_id),
q AS (SELECT DISTINCT member_id, year(loan_start) * 4 + quarter(loan_start) AS qn FROM d),
s AS (SELECT date_trunc('month', first_loan) AS cohort_month, count(*) AS members FROM f GROUP BY 1),
o AS (
  SELECT date_trunc('month', f.first_loan) AS cohort_month,
         q.qn - (year(f.first_loan) * 4 + quarter(f.first_loan)) AS quarter_offset,
         count(*) AS active_members
  FROM q JOIN f ON f.member_id = q.member_id GROUP BY 1, 2)
SELECT CAST(o.cohort_month AS DATE) AS cohort_month, CAST(o.quarter_offset AS INTEGER) AS quarter_offset,
       CAST(s.members AS BIGINT) AS members, CAST(o.active_members AS BIGINT) AS active_members,
       CAST(o.active_members AS DOUBLE) / s.members AS retention
FROM o JOIN s ON s.cohort_month = o.cohort_month
