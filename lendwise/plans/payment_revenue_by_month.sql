-- Payments and money received per month and normalised method.
SELECT CAST(date_trunc('month', payment_date) AS DATE) AS month, upper(trim(method)) AS method,
       CAST(count(*) AS BIGINT) AS payments, CAST(sum(amount_paid) AS DECIMAL(19,4)) AS amount
FROM payment GROUP BY 1, 2
