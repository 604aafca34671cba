-- Loan 11 with its catalogue item.
WITH l AS (SELECT DISTINCT * FROM loans WHERE loan_id = 11)
SELECT l.loan_id, l.member_id, l.item_id, l.loan_start, l.loan_due, l.loan_end, l.overdue_fee,
       i.title, i.author_id, i.type_id, i.published_year, i.isbn, i.date_added,
       i.current_status, i.member_id AS item_member_id
FROM l JOIN catalogue_item i ON i.item_id = l.item_id
