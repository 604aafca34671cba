-- Loans once per id with borrower, item, author and type; the stored fee.
WITH l AS (SELECT DISTINCT * FROM loans)
SELECT l.loan_id, l.member_id, m.first_name, m.last_name, l.item_id, i.title,
       a.author_first_name, a.author_last_name, t.item_type, i.published_year, i.isbn,
       i.date_added, l.loan_start, l.loan_due, l.overdue_fee
FROM l
JOIN catalogue_item i ON i.item_id = l.item_id
JOIN item_type t ON t.type_id = i.type_id
JOIN author a ON a.author_id = i.author_id
JOIN members m ON m.member_id = l.member_id
