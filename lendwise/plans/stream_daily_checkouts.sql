-- New loans (at least one insert) per start day of their highest-seq row.
WITH c AS (SELECT DISTINCT * FROM loan_changes),
w AS (SELECT loan_id, loan_start FROM c QUALIFY row_number() OVER (PARTITION BY loan_id ORDER BY seq DESC) = 1),
n AS (SELECT DISTINCT loan_id FROM c WHERE op = 'insert')
SELECT w.loan_start, CAST(count(*) AS BIGINT) AS new_loans
FROM w JOIN n ON n.loan_id = w.loan_id GROUP BY w.loan_start
