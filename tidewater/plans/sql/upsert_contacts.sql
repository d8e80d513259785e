-- The latest change per id (largest seq) replaces or adds the contact row.
WITH winners AS (
  SELECT _id, arg_max(struct_pack(name, address, phone, changed_at), seq) AS w
  FROM contact_updates GROUP BY _id
)
SELECT _id, w.name, w.address, w.phone, NULL::TIMESTAMPTZ AS created_at, w.changed_at FROM winners
UNION ALL
SELECT _id, name, address, phone, created_at, NULL::TIMESTAMPTZ AS changed_at FROM contacts
WHERE _id NOT IN (SELECT _id FROM winners)
