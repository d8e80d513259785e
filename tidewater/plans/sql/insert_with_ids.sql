-- Contacts plus the change rows whose id is new and occurs once in the batch.
WITH counts AS (SELECT _id, count(*) AS n FROM contact_updates GROUP BY _id)
SELECT _id, name, address, phone, created_at FROM contacts
UNION ALL
SELECT u._id, u.name, u.address, u.phone, NULL::TIMESTAMPTZ AS created_at
FROM contact_updates u JOIN counts c USING (_id)
WHERE c.n = 1 AND u._id NOT IN (SELECT _id FROM contacts)
