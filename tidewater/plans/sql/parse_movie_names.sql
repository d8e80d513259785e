-- One ASCII title per movie id; NULL when the id's lines disagree.
WITH titles_raw AS (
  SELECT TRY_CAST(split_part(line, '|', 1) AS INTEGER) AS movie_id,
         regexp_replace(split_part(line, '|', 2), '[^\x{00}-\x{7F}]', '', 'g') AS title
  FROM movie_lines
  WHERE len(string_split(line, '|')) >= 2 AND regexp_full_match(split_part(line, '|', 1), '[+-]?[0-9]+')
    AND TRY_CAST(split_part(line, '|', 1) AS INTEGER) IS NOT NULL
), titles AS (
  SELECT movie_id, CASE WHEN min(title) = max(title) THEN min(title) END AS title
  FROM titles_raw GROUP BY movie_id
)
SELECT movie_id, title FROM titles
