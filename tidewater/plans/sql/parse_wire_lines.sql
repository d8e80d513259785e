-- Relayed lines split on tab into at most five fields; the fifth keeps further tabs.
WITH parts AS (
  SELECT received_at, line,
         regexp_extract(line, '^([^\t]*)(?:\t([^\t]*)(?:\t([^\t]*)(?:\t([^\t]*)(?:\t((?s).*))?)?)?)?$',
                        ['a', 'b', 'c', 'd', 'e']) AS m,
         length(line) - length(replace(line, chr(9), '')) AS tabs
  FROM wire_lines WHERE line <> ''
)
SELECT received_at, m.a AS tweet_id,
       CASE WHEN tabs >= 1 THEN m.b END AS date, CASE WHEN tabs >= 2 THEN m.c END AS query,
       CASE WHEN tabs >= 3 THEN m.d END AS "user", CASE WHEN tabs >= 4 THEN m.e END AS tweet
FROM parts
