-- Contacts whose address contains a match of '^S'.
SELECT _id, name, address FROM contacts WHERE regexp_matches(address, '^S')
