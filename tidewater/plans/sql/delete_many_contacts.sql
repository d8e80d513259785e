-- The contacts whose address does not match '^S'.
SELECT _id, name, address, phone, created_at FROM contacts
WHERE NOT coalesce(regexp_matches(address, '^S'), false)
