-- Borrowing figures in groups of at least 10 borrowers; smaller groups lose state, then decade of birth.
WITH l AS (
  SELECT year(l.loan_start) AS year, t.item_type, year(m.date_of_birth) // 10 * 10 AS birth_decade,
         trim(a.state, ' ') AS state, l.member_id
  FROM (SELECT DISTINCT * FROM loans) l
  JOIN members m ON m.member_id = l.member_id
  JOIN member_address a ON a.address_id = m.address_id
  JOIN catalogue_item i ON i.item_id = l.item_id
  JOIN item_type t ON t.type_id = i.type_id),
one AS (SELECT *, count(DISTINCT member_id) OVER (PARTITION BY year, item_type, birth_decade, state) AS n1 FROM l),
two AS (SELECT *, count(DISTINCT member_id) OVER (PARTITION BY year, item_type, birth_decade) AS n2 FROM one WHERE n1 < 10),
three AS (SELECT *, count(DISTINCT member_id) OVER (PARTITION BY year, item_type) AS n3 FROM two WHERE n2 < 10),
shown AS (
  SELECT year, item_type, birth_decade, state, member_id FROM one WHERE n1 >= 10
  UNION ALL SELECT year, item_type, birth_decade, NULL, member_id FROM two WHERE n2 >= 10
  UNION ALL SELECT year, item_type, NULL, NULL, member_id FROM three WHERE n3 >= 10)
SELECT CAST(year AS INTEGER) AS year, item_type, CAST(birth_decade AS INTEGER) AS birth_decade, state,
       count(*) AS loans, count(DISTINCT member_id) AS members
FROM shown GROUP BY ALL
