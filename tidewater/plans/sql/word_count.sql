-- Every distinct white-space-separated word of the book with its count.
WITH words AS (
  SELECT unnest(regexp_split_to_array(line, '[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+')) AS word FROM book_lines
)
SELECT word, count(*)::BIGINT AS count FROM words WHERE word <> '' GROUP BY word
