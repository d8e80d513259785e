-- Test part: the first round-half-even(0.5 * rows) posts of the md5 ranking;
-- training: the posts whose id is in no test row.
WITH ranked AS (
  SELECT row_number() OVER (ORDER BY md5('0:' || tweet_id::VARCHAR), polarity NULLS FIRST,
                                   tweet NULLS FIRST) AS rank, *
  FROM labelled_posts
), cut AS (SELECT round_even(0.5 * count(*), 0) AS n FROM labelled_posts),
test AS (SELECT ranked.* FROM ranked, cut WHERE rank <= cut.n)
SELECT tweet_id, polarity, created_at, query, screen_name, tweet, true AS is_test FROM test
UNION ALL
SELECT tweet_id, polarity, created_at, query, screen_name, tweet, false AS is_test FROM ranked, cut
WHERE rank > cut.n AND tweet_id NOT IN (SELECT tweet_id FROM test)
