-- Mean rating and number of ratings per rated movie, with its title.
WITH fields AS (
  SELECT list_filter(regexp_split_to_array(line, '[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+'), lambda x: x <> '') AS f FROM rating_lines
), ratings AS (
  SELECT TRY_CAST(f[1] AS INTEGER) AS user_id, TRY_CAST(f[2] AS INTEGER) AS movie_id,
         CAST(f[3] AS DOUBLE) AS rating
  FROM fields
  WHERE len(f) >= 3 AND regexp_full_match(f[1], '[+-]?[0-9]+') AND regexp_full_match(f[2], '[+-]?[0-9]+')
    AND regexp_full_match(f[3], '[+-]?[0-9]+(\.[0-9]+)?')
    AND TRY_CAST(f[1] AS INTEGER) IS NOT NULL AND TRY_CAST(f[2] AS INTEGER) IS NOT NULL
), titles_raw AS (
  SELECT TRY_CAST(split_part(line, '|', 1) AS INTEGER) AS movie_id,
         regexp_replace(split_part(line, '|', 2), '[^\x{00}-\x{7F}]', '', 'g') AS title
  FROM movie_lines
  WHERE len(string_split(line, '|')) >= 2 AND regexp_full_match(split_part(line, '|', 1), '[+-]?[0-9]+')
    AND TRY_CAST(split_part(line, '|', 1) AS INTEGER) IS NOT NULL
), titles AS (
  SELECT movie_id, CASE WHEN min(title) = max(title) THEN min(title) END AS title
  FROM titles_raw GROUP BY movie_id
)
SELECT r.movie_id, t.title, avg(r.rating) AS avg_rating, count(*)::BIGINT AS num_ratings
FROM ratings r LEFT JOIN titles t USING (movie_id)
GROUP BY r.movie_id, t.title
