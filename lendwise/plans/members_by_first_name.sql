-- Members named 'Lika', ignoring case and trailing blanks.
SELECT member_id, first_name, last_name, date_of_birth, user_name, email, telephone, address_id
FROM members WHERE lower(rtrim(first_name)) = 'lika'
