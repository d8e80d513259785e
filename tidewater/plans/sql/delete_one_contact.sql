-- Every contact except the lowest-id one whose address matches '^S'.
SELECT _id, name, address, phone, created_at FROM contacts
WHERE _id IS DISTINCT FROM (SELECT min(_id) FROM contacts WHERE regexp_matches(address, '^S'))
