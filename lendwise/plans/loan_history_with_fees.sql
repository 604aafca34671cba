-- Loans once per id, fee recalculated at rate 10, with borrower, item, author and type.
WITH l AS (SELECT DISTINCT * FROM loans),
priced AS (
  SELECT loan_id, member_id, item_id, loan_start, loan_due,
         CASE WHEN loan_end IS NOT NULL AND loan_end > loan_start
              THEN CAST(greatest(date_diff('day', loan_due, loan_end), 0) * 10 AS DECIMAL(19,4))
              ELSE overdue_fee END AS overdue_fee
  FROM l)
SELECT p.loan_id, p.member_id, m.first_name, m.last_name, p.item_id, i.title,
       a.author_first_name, a.author_last_name, t.item_type, i.published_year, i.isbn,
       i.date_added, p.loan_start, p.loan_due, p.overdue_fee
FROM priced p
JOIN catalogue_item i ON i.item_id = p.item_id
JOIN item_type t ON t.type_id = i.type_id
JOIN author a ON a.author_id = i.author_id
JOIN members m ON m.member_id = p.member_id
