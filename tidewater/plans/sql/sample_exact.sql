-- The first 20000 labelled posts by md5('0:' || tweet_id), ties by polarity then text.
SELECT * FROM (
  SELECT (row_number() OVER (ORDER BY md5('0:' || tweet_id::VARCHAR), polarity NULLS FIRST,
                                      tweet NULLS FIRST))::INTEGER AS rank,
         tweet_id, polarity, created_at, query, screen_name, tweet
  FROM labelled_posts) WHERE rank <= 20000
