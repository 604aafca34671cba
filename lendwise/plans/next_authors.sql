WITH borrowed AS (
    SELECT l.loan_id, l.member_id, l.loan_start, i.author_id
    FROM (SELECT DISTINCT * FROM loans) l
    JOIN catalogue_item i USING (item_id)
    JOIN author a ON a.author_id = i.author_id
),
moves AS (
    SELECT member_id, author_id,
        lead(author_id) OVER (PARTITION BY member_id ORDER BY loan_start, loan_id) AS next_author_id
    FROM borrowed
),
counted AS (
    SELECT author_id, next_author_id, count(DISTINCT member_id) AS members
    FROM moves
    WHERE author_id <> next_author_id
    GROUP BY ALL
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY author_id ORDER BY members DESC, next_author_id) AS rank FROM counted
)
SELECT r.author_id, r.rank::INTEGER AS rank, r.next_author_id, a.author_first_name, a.author_last_name, r.members
FROM ranked r
JOIN author a ON a.author_id = r.next_author_id
WHERE r.rank <= 5
