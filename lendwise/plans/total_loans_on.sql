-- Distinct loans that started on 2023-04-05.
SELECT CAST(count(DISTINCT loan_id) AS BIGINT) AS total_loan
FROM loans WHERE loan_start = DATE '2023-04-05'
