-- Id and address of contacts named like the lowest-id named contact.
SELECT _id, address FROM contacts
WHERE name = (SELECT name FROM contacts WHERE name IS NOT NULL ORDER BY _id LIMIT 1)
