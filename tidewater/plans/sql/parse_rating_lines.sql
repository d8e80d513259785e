-- Valid rating lines as typed (user, movie, rating) rows.
WITH fields AS (
  SELECT list_filter(regexp_split_to_array(line, '[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+'), lambda x: x <> '') AS f FROM rating_lines
), ratings AS (
  SELECT TRY_CAST(f[1] AS INTEGER) AS user_id, TRY_CAST(f[2] AS INTEGER) AS movie_id,
         CAST(f[3] AS DOUBLE) AS rating
  FROM fields
  WHERE len(f) >= 3 AND regexp_full_match(f[1], '[+-]?[0-9]+') AND regexp_full_match(f[2], '[+-]?[0-9]+')
    AND regexp_full_match(f[3], '[+-]?[0-9]+(\.[0-9]+)?')
    AND TRY_CAST(f[1] AS INTEGER) IS NOT NULL AND TRY_CAST(f[2] AS INTEGER) IS NOT NULL
)
SELECT user_id, movie_id, rating FROM ratings
