-- Returned loans, late ones and their share, per year due.
WITH r AS (SELECT DISTINCT loan_id, loan_due, loan_end FROM loans WHERE loan_end IS NOT NULL)
SELECT CAST(year(loan_due) AS INTEGER) AS year, CAST(count(*) AS BIGINT) AS returned,
       CAST(count(*) FILTER (WHERE loan_end > loan_due) AS BIGINT) AS late,
       CAST(count(*) FILTER (WHERE loan_end > loan_due) AS DOUBLE) / count(*) AS late_rate
FROM r GROUP BY 1
