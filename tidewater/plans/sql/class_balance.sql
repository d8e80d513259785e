-- Rows per polarity in the training and evaluation posts.
WITH stacked AS (
  SELECT polarity, 1 AS train FROM labelled_posts
  UNION ALL SELECT polarity, 0 AS train FROM eval_posts
)
SELECT polarity, count(*) FILTER (WHERE train = 1)::BIGINT AS train_rows,
       count(*) FILTER (WHERE train = 0)::BIGINT AS test_rows, count(*)::BIGINT AS total
FROM stacked GROUP BY polarity
