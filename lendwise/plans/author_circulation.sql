-- Per author: items, distinct loans of those items and distinct borrowers.
WITH ic AS (SELECT author_id, count(*) AS items FROM catalogue_item GROUP BY author_id),
lc AS (
  SELECT i.author_id, count(DISTINCT l.loan_id) AS loans, count(DISTINCT l.member_id) AS borrowers
  FROM loans l JOIN catalogue_item i ON i.item_id = l.item_id GROUP BY i.author_id)
SELECT a.author_id, a.author_first_name, a.author_last_name,
       CAST(coalesce(ic.items, 0) AS BIGINT) AS items,
       CAST(coalesce(lc.loans, 0) AS BIGINT) AS loans,
       CAST(coalesce(lc.borrowers, 0) AS BIGINT) AS borrowers
FROM author a
LEFT JOIN ic ON ic.author_id = a.author_id
LEFT JOIN lc ON lc.author_id = a.author_id
