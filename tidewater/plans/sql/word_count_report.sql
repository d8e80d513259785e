-- Printable word counts: non-ASCII characters removed, empty printouts hidden,
-- positions by (count, word).
WITH words AS (
  SELECT unnest(regexp_split_to_array(line, '[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+')) AS word FROM book_lines
), counts AS (
  SELECT word, count(*)::BIGINT AS count FROM words WHERE word <> '' GROUP BY word
), shown AS (
  SELECT word, regexp_replace(word, '[^\x{00}-\x{7F}]', '', 'g') AS printed, count FROM counts
)
SELECT word, printed, count,
       (row_number() OVER (ORDER BY count, word))::INTEGER AS position,
       printed || ':' || chr(9) || chr(9) || count::VARCHAR AS line
FROM shown WHERE printed <> ''
