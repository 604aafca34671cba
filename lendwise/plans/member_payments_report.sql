-- Payments with the payer's details.
SELECT p.payment_id, p.member_id, p.payment_date, p.payment_time, p.amount_paid, p.method,
       m.first_name, m.last_name, m.email
FROM payment p JOIN members m ON m.member_id = p.member_id
