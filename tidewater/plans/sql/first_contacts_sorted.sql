-- The first ten contacts by name (NULL first), ties by id.
SELECT * FROM (
  SELECT (row_number() OVER (ORDER BY name ASC NULLS FIRST, _id))::INTEGER AS rank, _id, name, address
  FROM contacts) WHERE rank <= 10
