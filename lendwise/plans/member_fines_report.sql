-- Fine accounts with the holder's details.
SELECT f.fine_id, f.member_id, f.total_fine, f.amount_paid, f.outstanding_debt,
       m.first_name, m.last_name, m.email, m.telephone
FROM fine_account f JOIN members m ON m.member_id = f.member_id
