-- Polarity labels as text, indexed most frequent first, ties by text.
WITH counts AS (SELECT polarity::VARCHAR AS label, count(*)::BIGINT AS rows FROM labelled_posts GROUP BY 1)
SELECT label, rows, (row_number() OVER (ORDER BY rows DESC, label) - 1)::DOUBLE AS label_index FROM counts
