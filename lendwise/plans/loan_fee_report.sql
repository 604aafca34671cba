-- Every loan with its fee at rate 10, its borrower's details and its item.
WITH l AS (SELECT DISTINCT * FROM loans)
SELECT l.loan_id, l.member_id, l.item_id, l.loan_start, l.loan_due, l.loan_end,
       CASE WHEN l.loan_end IS NOT NULL AND l.loan_end > l.loan_start
            THEN CAST(greatest(date_diff('day', l.loan_due, l.loan_end), 0) * 10 AS DECIMAL(19,4))
            ELSE l.overdue_fee END AS overdue_fee,
       m.first_name, m.last_name, m.email, m.telephone, i.title, i.current_status
FROM l
JOIN members m ON m.member_id = l.member_id
JOIN catalogue_item i ON i.item_id = l.item_id
