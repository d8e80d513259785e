-- Every contact whose address matches '^S' gets the new phone.
SELECT _id, name, address,
       CASE WHEN coalesce(regexp_matches(address, '^S'), false) THEN '+0 000 0000' ELSE phone END AS phone,
       created_at,
       coalesce(regexp_matches(address, '^S'), false) AND phone IS DISTINCT FROM '+0 000 0000' AS modified
FROM contacts
