-- The labelled posts as read back from Latin-1 CSV: characters outside Latin-1 become '?'.
SELECT polarity AS label, tweet_id, regexp_replace(created_at, '[^\x{00}-\x{FF}]', '?', 'g') AS date,
       regexp_replace(query, '[^\x{00}-\x{FF}]', '?', 'g') AS query,
       regexp_replace(screen_name, '[^\x{00}-\x{FF}]', '?', 'g') AS "user",
       regexp_replace(tweet, '[^\x{00}-\x{FF}]', '?', 'g') AS tweet
FROM labelled_posts
