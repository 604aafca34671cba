-- Per author with returned loans of their items: returned, late (ended after due) and the share late.
WITH r AS (SELECT DISTINCT loan_id, item_id, loan_due, loan_end FROM loans WHERE loan_end IS NOT NULL)
SELECT a.author_id, a.author_first_name, a.author_last_name,
       CAST(count(*) AS BIGINT) AS returned,
       CAST(count(*) FILTER (WHERE r.loan_end > r.loan_due) AS BIGINT) AS late,
       CAST(count(*) FILTER (WHERE r.loan_end > r.loan_due) AS DOUBLE) / count(*) AS late_rate
FROM r
JOIN catalogue_item i ON i.item_id = r.item_id
JOIN author a ON a.author_id = i.author_id
GROUP BY a.author_id, a.author_first_name, a.author_last_name
