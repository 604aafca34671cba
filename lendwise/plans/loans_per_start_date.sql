-- Distinct loans per start date.
SELECT loan_start, CAST(count(DISTINCT loan_id) AS BIGINT) AS total_loan
FROM loans GROUP BY loan_start
