-- Contacts whose address sorts strictly after 'S' in byte order.
SELECT _id, name, address FROM contacts WHERE address > 'S'
