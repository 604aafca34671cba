-- Text values that are not in their clean form.
WITH cells AS (
  SELECT 'item_type' AS table_name, CAST(type_id AS VARCHAR) AS row_key, unnest(['item_type']) AS c, unnest([item_type]) AS v FROM item_type UNION ALL
  SELECT 'member_address' AS table_name, CAST(address_id AS VARCHAR) AS row_key, unnest(['address1', 'address2', 'state', 'postcode']) AS c, unnest([address1, address2, state, postcode]) AS v FROM member_address UNION ALL
  SELECT 'members' AS table_name, CAST(member_id AS VARCHAR) AS row_key, unnest(['first_name', 'last_name', 'user_name', 'email', 'telephone']) AS c, unnest([first_name, last_name, user_name, email, telephone]) AS v FROM members UNION ALL
  SELECT 'member_exit' AS table_name, CAST(member_id AS VARCHAR) AS row_key, unnest(['first_name', 'last_name', 'user_name', 'email', 'telephone']) AS c, unnest([first_name, last_name, user_name, email, telephone]) AS v FROM member_exit UNION ALL
  SELECT 'author' AS table_name, CAST(author_id AS VARCHAR) AS row_key, unnest(['author_first_name', 'author_last_name']) AS c, unnest([author_first_name, author_last_name]) AS v FROM author UNION ALL
  SELECT 'catalogue_item' AS table_name, CAST(item_id AS VARCHAR) AS row_key, unnest(['title', 'isbn', 'current_status']) AS c, unnest([title, isbn, current_status]) AS v FROM catalogue_item UNION ALL
  SELECT 'payment' AS table_name, CAST(payment_id AS VARCHAR) AS row_key, unnest(['payment_time', 'method']) AS c, unnest([payment_time, method]) AS v FROM payment),
spaced AS (
  SELECT *, trim(regexp_replace(v,
    '[\x{9}-\x{D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g'), ' ') AS s
  FROM cells),
spelt AS (
  SELECT *, CASE
    WHEN c = 'postcode' THEN translate(s, 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
    WHEN c = 'payment_time' AND regexp_matches(s, '^[0-9]:') THEN '0' || s
    WHEN c = 'item_type' AND regexp_full_match(s, '[Oo][Tt][Hh][Ee][Rr][Ss]') THEN 'Other Media'
    WHEN c IN ('current_status', 'method', 'item_type') THEN coalesce(
      list_filter(['Available', 'Loan', 'Card', 'Cash', 'Book', 'Journal', 'DVD', 'Other Media'],
                  lambda w: lower(w) = translate(s, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'))[1], s)
    ELSE s END AS n
  FROM spaced)
SELECT table_name, row_key, c AS column_name, v AS old_value, n AS new_value FROM spelt WHERE v <> n
