-- The ten member ids with most distinct loans; ties by smaller member id.
WITH c AS (SELECT member_id, count(DISTINCT loan_id) AS loans FROM loans GROUP BY member_id),
r AS (SELECT member_id, loans, row_number() OVER (ORDER BY loans DESC, member_id) AS rank FROM c)
SELECT CAST(r.rank AS INTEGER) AS rank, r.member_id, m.first_name, m.last_name, CAST(r.loans AS BIGINT) AS loans
FROM r LEFT JOIN members m ON m.member_id = r.member_id
WHERE r.rank <= 10
