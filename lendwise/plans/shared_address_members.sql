-- Addresses held by at least two current members, with the member ids ascending.
WITH s AS (
  SELECT address_id, count(*) AS members, list_sort(list(member_id)) AS member_ids
  FROM members GROUP BY address_id HAVING count(*) >= 2)
SELECT s.address_id, a.postcode, CAST(s.members AS BIGINT) AS members, s.member_ids
FROM s LEFT JOIN member_address a ON a.address_id = s.address_id
