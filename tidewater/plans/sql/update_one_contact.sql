-- The lowest-id contact whose address matches '^S' gets the new phone.
WITH target AS (SELECT min(_id) AS _id FROM contacts WHERE regexp_matches(address, '^S'))
SELECT c._id, c.name, c.address,
       CASE WHEN c._id = t._id THEN '+0 000 0000' ELSE c.phone END AS phone, c.created_at,
       coalesce(c._id = t._id AND c.phone IS DISTINCT FROM '+0 000 0000', false) AS modified
FROM contacts c CROSS JOIN target t
