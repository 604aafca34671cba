-- Distinct loans started on every day from 2019-01-01 to 2026-12-31, zero days included.
WITH cal AS (SELECT CAST(d AS DATE) AS day FROM range(DATE '2019-01-01', DATE '2027-01-01', INTERVAL 1 DAY) r(d)),
c AS (SELECT loan_start, count(DISTINCT loan_id) AS n FROM loans GROUP BY loan_start)
SELECT cal.day, CAST(coalesce(c.n, 0) AS BIGINT) AS total_loan
FROM cal LEFT JOIN c ON c.loan_start = cal.day
