-- Evaluation posts scored by Bernoulli naive Bayes on word presence.
-- Tokens follow the cleansing steps: HTML, lower-case, links, mentions,
-- hashtags, punctuation, fused words and quotes, stop words, lower-case.
WITH tok_h AS (SELECT *, CASE WHEN contains(regexp_replace(regexp_replace(regexp_replace(regexp_replace(coalesce(tweet, ''), '(?is)<script(?:[\s/][^>]*)?>.*?(?:</script[^>]*>|\z)', '', 'g'), '(?is)<style(?:[\s/][^>]*)?>.*?(?:</style[^>]*>|\z)', '', 'g'), '(?s)<!--.*?(?:-->|\z)', '', 'g'), '<[A-Za-z/!][^>]*>', '', 'g'), '&#') THEN array_to_string(list_transform(range(1, len(regexp_split_to_array(regexp_replace(regexp_replace(regexp_replace(regexp_replace(coalesce(tweet, ''), '(?is)<script(?:[\s/][^>]*)?>.*?(?:</script[^>]*>|\z)', '', 'g'), '(?is)<style(?:[\s/][^>]*)?>.*?(?:</style[^>]*>|\z)', '', 'g'), '(?s)<!--.*?(?:-->|\z)', '', 'g'), '<[A-Za-z/!][^>]*>', '', 'g'), '&(?:#[0-9]+;?|#[xX][0-9a-fA-F]+;?|quot;|QUOT;|apos;|lt;|LT;|gt;|GT;|nbsp;|copy;|COPY;|reg;|REG;|trade;|hellip;|mdash;|ndash;|lsquo;|rsquo;|ldquo;|rdquo;|laquo;|raquo;|middot;|bull;|deg;|euro;|pound;|amp;|AMP;)')) + 1), lambda i: regexp_split_to_array(regexp_replace(regexp_replace(regexp_replace(regexp_replace(coalesce(tweet, ''), '(?is)<script(?:[\s/][^>]*)?>.*?(?:</script[^>]*>|\z)', '', 'g'), '(?is)<style(?:[\s/][^>]*)?>.*?(?:</style[^>]*>|\z)', '', 'g'), '(?s)<!--.*?(?:-->|\z)', '', 'g'), '<[A-Za-z/!][^>]*>', '', 'g'), '&(?:#[0-9]+;?|#[xX][0-9a-fA-F]+;?|quot;|QUOT;|apos;|lt;|LT;|gt;|GT;|nbsp;|copy;|COPY;|reg;|REG;|trade;|hellip;|mdash;|ndash;|lsquo;|rsquo;|ldquo;|rdquo;|laquo;|raquo;|middot;|bull;|deg;|euro;|pound;|amp;|AMP;)')[i] || coalesce(list_transform(regexp_extract_all(regexp_replace(regexp_replace(regexp_replace(regexp_replace(coalesce(tweet, ''), '(?is)<script(?:[\s/][^>]*)?>.*?(?:</script[^>]*>|\z)', '', 'g'), '(?is)<style(?:[\s/][^>]*)?>.*?(?:</style[^>]*>|\z)', '', 'g'), '(?s)<!--.*?(?:-->|\z)', '', 'g'), '<[A-Za-z/!][^>]*>', '', 'g'), '&(?:#[0-9]+;?|#[xX][0-9a-fA-F]+;?|quot;|QUOT;|apos;|lt;|LT;|gt;|GT;|nbsp;|copy;|COPY;|reg;|REG;|trade;|hellip;|mdash;|ndash;|lsquo;|rsquo;|ldquo;|rdquo;|laquo;|raquo;|middot;|bull;|deg;|euro;|pound;|amp;|AMP;)'), lambda r: CASE WHEN starts_with(r, '&#') THEN CASE WHEN (length(regexp_extract(r, '^&#[xX]?0*([0-9a-fA-F]+)', 1)) > CASE WHEN regexp_matches(r, '^&#[xX]') THEN 6 ELSE 7 END) OR (CASE WHEN regexp_matches(r, '^&#[xX]') THEN TRY_CAST('0x' || regexp_extract(r, '^&#[xX]?0*([0-9a-fA-F]+)', 1) AS BIGINT) ELSE TRY_CAST(regexp_extract(r, '^&#[xX]?0*([0-9a-fA-F]+)', 1) AS BIGINT) END) > 1114111 OR (CASE WHEN regexp_matches(r, '^&#[xX]') THEN TRY_CAST('0x' || regexp_extract(r, '^&#[xX]?0*([0-9a-fA-F]+)', 1) AS BIGINT) ELSE TRY_CAST(regexp_extract(r, '^&#[xX]?0*([0-9a-fA-F]+)', 1) AS BIGINT) END) BETWEEN 55296 AND 57343 OR (CASE WHEN regexp_matches(r, '^&#[xX]') THEN TRY_CAST('0x' || regexp_extract(r, '^&#[xX]?0*([0-9a-fA-F]+)', 1) AS BIGINT) ELSE TRY_CAST(regexp_extract(r, '^&#[xX]?0*([0-9a-fA-F]+)', 1) AS BIGINT) END) = 0 THEN chr(65533) WHEN (CASE WHEN regexp_matches(r, '^&#[xX]') THEN TRY_CAST('0x' || regexp_extract(r, '^&#[xX]?0*([0-9a-fA-F]+)', 1) AS BIGINT) ELSE TRY_CAST(regexp_extract(r, '^&#[xX]?0*([0-9a-fA-F]+)', 1) AS BIGINT) END) = 13 THEN chr(13) WHEN (CASE WHEN regexp_matches(r, '^&#[xX]') THEN TRY_CAST('0x' || regexp_extract(r, '^&#[xX]?0*([0-9a-fA-F]+)', 1) AS BIGINT) ELSE TRY_CAST(regexp_extract(r, '^&#[xX]?0*([0-9a-fA-F]+)', 1) AS BIGINT) END) BETWEEN 128 AND 159 THEN ['€', chr(129), '‚', 'ƒ', '„', '…', '†', '‡', 'ˆ', '‰', 'Š', '‹', 'Œ', chr(141), 'Ž', chr(143), chr(144), '‘', '’', '“', '”', '•', '–', '—', '˜', '™', 'š', '›', 'œ', chr(157), 'ž', 'Ÿ'][(CASE WHEN regexp_matches(r, '^&#[xX]') THEN TRY_CAST('0x' || regexp_extract(r, '^&#[xX]?0*([0-9a-fA-F]+)', 1) AS BIGINT) ELSE TRY_CAST(regexp_extract(r, '^&#[xX]?0*([0-9a-fA-F]+)', 1) AS BIGINT) END) - 127] WHEN (CASE WHEN regexp_matches(r, '^&#[xX]') THEN TRY_CAST('0x' || regexp_extract(r, '^&#[xX]?0*([0-9a-fA-F]+)', 1) AS BIGINT) ELSE TRY_CAST(regexp_extract(r, '^&#[xX]?0*([0-9a-fA-F]+)', 1) AS BIGINT) END) BETWEEN 1 AND 8 OR (CASE WHEN regexp_matches(r, '^&#[xX]') THEN TRY_CAST('0x' || regexp_extract(r, '^&#[xX]?0*([0-9a-fA-F]+)', 1) AS BIGINT) ELSE TRY_CAST(regexp_extract(r, '^&#[xX]?0*([0-9a-fA-F]+)', 1) AS BIGINT) END) = 11 OR (CASE WHEN regexp_matches(r, '^&#[xX]') THEN TRY_CAST('0x' || regexp_extract(r, '^&#[xX]?0*([0-9a-fA-F]+)', 1) AS BIGINT) ELSE TRY_CAST(regexp_extract(r, '^&#[xX]?0*([0-9a-fA-F]+)', 1) AS BIGINT) END) BETWEEN 14 AND 31 OR (CASE WHEN regexp_matches(r, '^&#[xX]') THEN TRY_CAST('0x' || regexp_extract(r, '^&#[xX]?0*([0-9a-fA-F]+)', 1) AS BIGINT) ELSE TRY_CAST(regexp_extract(r, '^&#[xX]?0*([0-9a-fA-F]+)', 1) AS BIGINT) END) BETWEEN 127 AND 159 OR (CASE WHEN regexp_matches(r, '^&#[xX]') THEN TRY_CAST('0x' || regexp_extract(r, '^&#[xX]?0*([0-9a-fA-F]+)', 1) AS BIGINT) ELSE TRY_CAST(regexp_extract(r, '^&#[xX]?0*([0-9a-fA-F]+)', 1) AS BIGINT) END) BETWEEN 64976 AND 65007 OR ((CASE WHEN regexp_matches(r, '^&#[xX]') THEN TRY_CAST('0x' || regexp_extract(r, '^&#[xX]?0*([0-9a-fA-F]+)', 1) AS BIGINT) ELSE TRY_CAST(regexp_extract(r, '^&#[xX]?0*([0-9a-fA-F]+)', 1) AS BIGINT) END) % 65536) >= 65534 THEN '' ELSE chr((CASE WHEN regexp_matches(r, '^&#[xX]') THEN TRY_CAST('0x' || regexp_extract(r, '^&#[xX]?0*([0-9a-fA-F]+)', 1) AS BIGINT) ELSE TRY_CAST(regexp_extract(r, '^&#[xX]?0*([0-9a-fA-F]+)', 1) AS BIGINT) END)::INTEGER) END ELSE CASE r WHEN '&quot;' THEN '"' WHEN '&QUOT;' THEN '"' WHEN '&apos;' THEN '''' WHEN '&lt;' THEN '<' WHEN '&LT;' THEN '<' WHEN '&gt;' THEN '>' WHEN '&GT;' THEN '>' WHEN '&nbsp;' THEN chr(160) WHEN '&copy;' THEN '©' WHEN '&COPY;' THEN '©' WHEN '&reg;' THEN '®' WHEN '&REG;' THEN '®' WHEN '&trade;' THEN '™' WHEN '&hellip;' THEN '…' WHEN '&mdash;' THEN '—' WHEN '&ndash;' THEN '–' WHEN '&lsquo;' THEN '‘' WHEN '&rsquo;' THEN '’' WHEN '&ldquo;' THEN '“' WHEN '&rdquo;' THEN '”' WHEN '&laquo;' THEN '«' WHEN '&raquo;' THEN '»' WHEN '&middot;' THEN '·' WHEN '&bull;' THEN '•' WHEN '&deg;' THEN '°' WHEN '&euro;' THEN '€' WHEN '&pound;' THEN '£' WHEN '&amp;' THEN '&' WHEN '&AMP;' THEN '&' END END)[i], '')), '') ELSE replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(coalesce(tweet, ''), '(?is)<script(?:[\s/][^>]*)?>.*?(?:</script[^>]*>|\z)', '', 'g'), '(?is)<style(?:[\s/][^>]*)?>.*?(?:</style[^>]*>|\z)', '', 'g'), '(?s)<!--.*?(?:-->|\z)', '', 'g'), '<[A-Za-z/!][^>]*>', '', 'g'), '&quot;', '"'), '&QUOT;', '"'), '&apos;', ''''), '&lt;', '<'), '&LT;', '<'), '&gt;', '>'), '&GT;', '>'), '&nbsp;', chr(160)), '&copy;', '©'), '&COPY;', '©'), '&reg;', '®'), '&REG;', '®'), '&trade;', '™'), '&hellip;', '…'), '&mdash;', '—'), '&ndash;', '–'), '&lsquo;', '‘'), '&rsquo;', '’'), '&ldquo;', '“'), '&rdquo;', '”'), '&laquo;', '«'), '&raquo;', '»'), '&middot;', '·'), '&bull;', '•'), '&deg;', '°'), '&euro;', '€'), '&pound;', '£'), '&amp;', '&'), '&AMP;', '&') END AS h FROM labelled_posts),
tok_p AS (SELECT *, translate(regexp_replace(regexp_replace(regexp_replace(lower(h), '(?:www\.|https?://)[^\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', 'URL', 'g'), '@[^\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', 'USERTAGGING', 'g'), '#([^\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+)', '\1', 'g'), '!"#$%&''()*+,-./:;<=>?@[\]^_`{|}~', '') AS p FROM tok_h),
tok_f AS (SELECT *, regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(p, '([‘’“”])', ' \1 ', 'g'), '\b(can)(not)\b', '\1 \2', 'g'), '\b(gim)(me)\b', '\1 \2', 'g'), '\b(gon)(na)\b', '\1 \2', 'g'), '\b(got)(ta)\b', '\1 \2', 'g'), '\b(lem)(me)\b', '\1 \2', 'g'), '\b(wan)(na)([\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]|$)', '\1 \2\3', 'g') AS f FROM tok_p),
tok AS (SELECT row_number() OVER () AS rid, tweet_id, polarity, list_transform(list_filter(regexp_split_to_array(f, '[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+'), lambda t: t <> '' AND NOT list_contains(['i', 'me', 'my', 'myself', 'we', 'our', 'ours', 'ourselves', 'you', 'your', 'yours', 'yourself', 'yourselves', 'he', 'him', 'his', 'himself', 'she', 'her', 'hers', 'herself', 'it', 'its', 'itself', 'they', 'them', 'their', 'theirs', 'themselves', 'what', 'which', 'who', 'whom', 'this', 'that', 'these', 'those', 'am', 'is', 'are', 'was', 'were', 'be', 'been', 'being', 'have', 'has', 'had', 'having', 'do', 'does', 'did', 'doing', 'a', 'an', 'the', 'and', 'but', 'if', 'or', 'because', 'as', 'until', 'while', 'of', 'at', 'by', 'for', 'with', 'about', 'against', 'between', 'into', 'through', 'during', 'before', 'after', 'above', 'below', 'to', 'from', 'up', 'down', 'in', 'out', 'on', 'off', 'over', 'under', 'again', 'further', 'then', 'once', 'here', 'there', 'when', 'where', 'why', 'how', 'all', 'any', 'both', 'each', 'few', 'more', 'most', 'other', 'some', 'such', 'no', 'nor', 'not', 'only', 'own', 'same', 'so', 'than', 'too', 'very', 's', 't', 'can', 'will', 'just', 'don', 'should', 'now', 'i''ll', 'you''ll', 'he''ll', 'she''ll', 'we''ll', 'they''ll', 'i''d', 'you''d', 'he''d', 'she''d', 'we''d', 'they''d', 'i''m', 'you''re', 'he''s', 'she''s', 'it''s', 'we''re', 'they''re', 'i''ve', 'we''ve', 'you''ve', 'they''ve', 'isn''t', 'aren''t', 'wasn''t', 'weren''t', 'haven''t', 'hasn''t', 'hadn''t', 'don''t', 'doesn''t', 'didn''t', 'won''t', 'wouldn''t', 'shan''t', 'shouldn''t', 'mustn''t', 'can''t', 'couldn''t', 'cannot', 'could', 'here''s', 'how''s', 'let''s', 'ought', 'that''s', 'there''s', 'what''s', 'when''s', 'where''s', 'who''s', 'why''s', 'would'], t) AND t NOT IN ('URL', 'USERTAGGING')), lambda t: lower(t)) AS tokens FROM tok_f),
etok_h AS (SELECT *, CASE WHEN contains(regexp_replace(regexp_replace(regexp_replace(regexp_replace(coalesce(tweet, ''), '(?is)<script(?:[\s/][^>]*)?>.*?(?:</script[^>]*>|\z)', '', 'g'), '(?is)<style(?:[\s/][^>]*)?>.*?(?:</style[^>]*>|\z)', '', 'g'), '(?s)<!--.*?(?:-->|\z)', '', 'g'), '<[A-Za-z/!][^>]*>', '', 'g'), '&#') THEN array_to_string(list_transform(range(1, len(regexp_split_to_array(regexp_replace(regexp_replace(regexp_replace(regexp_replace(coalesce(tweet, ''), '(?is)<script(?:[\s/][^>]*)?>.*?(?:</script[^>]*>|\z)', '', 'g'), '(?is)<style(?:[\s/][^>]*)?>.*?(?:</style[^>]*>|\z)', '', 'g'), '(?s)<!--.*?(?:-->|\z)', '', 'g'), '<[A-Za-z/!][^>]*>', '', 'g'), '&(?:#[0-9]+;?|#[xX][0-9a-fA-F]+;?|quot;|QUOT;|apos;|lt;|LT;|gt;|GT;|nbsp;|copy;|COPY;|reg;|REG;|trade;|hellip;|mdash;|ndash;|lsquo;|rsquo;|ldquo;|rdquo;|laquo;|raquo;|middot;|bull;|deg;|euro;|pound;|amp;|AMP;)')) + 1), lambda i: regexp_split_to_array(regexp_replace(regexp_replace(regexp_replace(regexp_replace(coalesce(tweet, ''), '(?is)<script(?:[\s/][^>]*)?>.*?(?:</script[^>]*>|\z)', '', 'g'), '(?is)<style(?:[\s/][^>]*)?>.*?(?:</style[^>]*>|\z)', '', 'g'), '(?s)<!--.*?(?:-->|\z)', '', 'g'), '<[A-Za-z/!][^>]*>', '', 'g'), '&(?:#[0-9]+;?|#[xX][0-9a-fA-F]+;?|quot;|QUOT;|apos;|lt;|LT;|gt;|GT;|nbsp;|copy;|COPY;|reg;|REG;|trade;|hellip;|mdash;|ndash;|lsquo;|rsquo;|ldquo;|rdquo;|laquo;|raquo;|middot;|bull;|deg;|euro;|pound;|amp;|AMP;)')[i] || coalesce(list_transform(regexp_extract_all(regexp_replace(regexp_replace(regexp_replace(regexp_replace(coalesce(tweet, ''), '(?is)<script(?:[\s/][^>]*)?>.*?(?:</script[^>]*>|\z)', '', 'g'), '(?is)<style(?:[\s/][^>]*)?>.*?(?:</style[^>]*>|\z)', '', 'g'), '(?s)<!--.*?(?:-->|\z)', '', 'g'), '<[A-Za-z/!][^>]*>', '', 'g'), '&(?:#[0-9]+;?|#[xX][0-9a-fA-F]+;?|quot;|QUOT;|apos;|lt;|LT;|gt;|GT;|nbsp;|copy;|COPY;|reg;|REG;|trade;|hellip;|mdash;|ndash;|lsquo;|rsquo;|ldquo;|rdquo;|laquo;|raquo;|middot;|bull;|deg;|euro;|pound;|amp;|AMP;)'), lambda r: CASE WHEN starts_with(r, '&#') THEN CASE WHEN (length(regexp_extract(r, '^&#[xX]?0*([0-9a-fA-F]+)', 1)) > CASE WHEN regexp_matches(r, '^&#[xX]') THEN 6 ELSE 7 END) OR (CASE WHEN regexp_matches(r, '^&#[xX]') THEN TRY_CAST('0x' || regexp_extract(r, '^&#[xX]?0*([0-9a-fA-F]+)', 1) AS BIGINT) ELSE TRY_CAST(regexp_extract(r, '^&#[xX]?0*([0-9a-fA-F]+)', 1) AS BIGINT) END) > 1114111 OR (CASE WHEN regexp_matches(r, '^&#[xX]') THEN TRY_CAST('0x' || regexp_extract(r, '^&#[xX]?0*([0-9a-fA-F]+)', 1) AS BIGINT) ELSE TRY_CAST(regexp_extract(r, '^&#[xX]?0*([0-9a-fA-F]+)', 1) AS BIGINT) END) BETWEEN 55296 AND 57343 OR (CASE WHEN regexp_matches(r, '^&#[xX]') THEN TRY_CAST('0x' || regexp_extract(r, '^&#[xX]?0*([0-9a-fA-F]+)', 1) AS BIGINT) ELSE TRY_CAST(regexp_extract(r, '^&#[xX]?0*([0-9a-fA-F]+)', 1) AS BIGINT) END) = 0 THEN chr(65533) WHEN (CASE WHEN regexp_matches(r, '^&#[xX]') THEN TRY_CAST('0x' || regexp_extract(r, '^&#[xX]?0*([0-9a-fA-F]+)', 1) AS BIGINT) ELSE TRY_CAST(regexp_extract(r, '^&#[xX]?0*([0-9a-fA-F]+)', 1) AS BIGINT) END) = 13 THEN chr(13) WHEN (CASE WHEN regexp_matches(r, '^&#[xX]') THEN TRY_CAST('0x' || regexp_extract(r, '^&#[xX]?0*([0-9a-fA-F]+)', 1) AS BIGINT) ELSE TRY_CAST(regexp_extract(r, '^&#[xX]?0*([0-9a-fA-F]+)', 1) AS BIGINT) END) BETWEEN 128 AND 159 THEN ['€', chr(129), '‚', 'ƒ', '„', '…', '†', '‡', 'ˆ', '‰', 'Š', '‹', 'Œ', chr(141), 'Ž', chr(143), chr(144), '‘', '’', '“', '”', '•', '–', '—', '˜', '™', 'š', '›', 'œ', chr(157), 'ž', 'Ÿ'][(CASE WHEN regexp_matches(r, '^&#[xX]') THEN TRY_CAST('0x' || regexp_extract(r, '^&#[xX]?0*([0-9a-fA-F]+)', 1) AS BIGINT) ELSE TRY_CAST(regexp_extract(r, '^&#[xX]?0*([0-9a-fA-F]+)', 1) AS BIGINT) END) - 127] WHEN (CASE WHEN regexp_matches(r, '^&#[xX]') THEN TRY_CAST('0x' || regexp_extract(r, '^&#[xX]?0*([0-9a-fA-F]+)', 1) AS BIGINT) ELSE TRY_CAST(regexp_extract(r, '^&#[xX]?0*([0-9a-fA-F]+)', 1) AS BIGINT) END) BETWEEN 1 AND 8 OR (CASE WHEN regexp_matches(r, '^&#[xX]') THEN TRY_CAST('0x' || regexp_extract(r, '^&#[xX]?0*([0-9a-fA-F]+)', 1) AS BIGINT) ELSE TRY_CAST(regexp_extract(r, '^&#[xX]?0*([0-9a-fA-F]+)', 1) AS BIGINT) END) = 11 OR (CASE WHEN regexp_matches(r, '^&#[xX]') THEN TRY_CAST('0x' || regexp_extract(r, '^&#[xX]?0*([0-9a-fA-F]+)', 1) AS BIGINT) ELSE TRY_CAST(regexp_extract(r, '^&#[xX]?0*([0-9a-fA-F]+)', 1) AS BIGINT) END) BETWEEN 14 AND 31 OR (CASE WHEN regexp_matches(r, '^&#[xX]') THEN TRY_CAST('0x' || regexp_extract(r, '^&#[xX]?0*([0-9a-fA-F]+)', 1) AS BIGINT) ELSE TRY_CAST(regexp_extract(r, '^&#[xX]?0*([0-9a-fA-F]+)', 1) AS BIGINT) END) BETWEEN 127 AND 159 OR (CASE WHEN regexp_matches(r, '^&#[xX]') THEN TRY_CAST('0x' || regexp_extract(r, '^&#[xX]?0*([0-9a-fA-F]+)', 1) AS BIGINT) ELSE TRY_CAST(regexp_extract(r, '^&#[xX]?0*([0-9a-fA-F]+)', 1) AS BIGINT) END) BETWEEN 64976 AND 65007 OR ((CASE WHEN regexp_matches(r, '^&#[xX]') THEN TRY_CAST('0x' || regexp_extract(r, '^&#[xX]?0*([0-9a-fA-F]+)', 1) AS BIGINT) ELSE TRY_CAST(regexp_extract(r, '^&#[xX]?0*([0-9a-fA-F]+)', 1) AS BIGINT) END) % 65536) >= 65534 THEN '' ELSE chr((CASE WHEN regexp_matches(r, '^&#[xX]') THEN TRY_CAST('0x' || regexp_extract(r, '^&#[xX]?0*([0-9a-fA-F]+)', 1) AS BIGINT) ELSE TRY_CAST(regexp_extract(r, '^&#[xX]?0*([0-9a-fA-F]+)', 1) AS BIGINT) END)::INTEGER) END ELSE CASE r WHEN '&quot;' THEN '"' WHEN '&QUOT;' THEN '"' WHEN '&apos;' THEN '''' WHEN '&lt;' THEN '<' WHEN '&LT;' THEN '<' WHEN '&gt;' THEN '>' WHEN '&GT;' THEN '>' WHEN '&nbsp;' THEN chr(160) WHEN '&copy;' THEN '©' WHEN '&COPY;' THEN '©' WHEN '&reg;' THEN '®' WHEN '&REG;' THEN '®' WHEN '&trade;' THEN '™' WHEN '&hellip;' THEN '…' WHEN '&mdash;' THEN '—' WHEN '&ndash;' THEN '–' WHEN '&lsquo;' THEN '‘' WHEN '&rsquo;' THEN '’' WHEN '&ldquo;' THEN '“' WHEN '&rdquo;' THEN '”' WHEN '&laquo;' THEN '«' WHEN '&raquo;' THEN '»' WHEN '&middot;' THEN '·' WHEN '&bull;' THEN '•' WHEN '&deg;' THEN '°' WHEN '&euro;' THEN '€' WHEN '&pound;' THEN '£' WHEN '&amp;' THEN '&' WHEN '&AMP;' THEN '&' END END)[i], '')), '') ELSE replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(coalesce(tweet, ''), '(?is)<script(?:[\s/][^>]*)?>.*?(?:</script[^>]*>|\z)', '', 'g'), '(?is)<style(?:[\s/][^>]*)?>.*?(?:</style[^>]*>|\z)', '', 'g'), '(?s)<!--.*?(?:-->|\z)', '', 'g'), '<[A-Za-z/!][^>]*>', '', 'g'), '&quot;', '"'), '&QUOT;', '"'), '&apos;', ''''), '&lt;', '<'), '&LT;', '<'), '&gt;', '>'), '&GT;', '>'), '&nbsp;', chr(160)), '&copy;', '©'), '&COPY;', '©'), '&reg;', '®'), '&REG;', '®'), '&trade;', '™'), '&hellip;', '…'), '&mdash;', '—'), '&ndash;', '–'), '&lsquo;', '‘'), '&rsquo;', '’'), '&ldquo;', '“'), '&rdquo;', '”'), '&laquo;', '«'), '&raquo;', '»'), '&middot;', '·'), '&bull;', '•'), '&deg;', '°'), '&euro;', '€'), '&pound;', '£'), '&amp;', '&'), '&AMP;', '&') END AS h FROM eval_posts),
etok_p AS (SELECT *, translate(regexp_replace(regexp_replace(regexp_replace(lower(h), '(?:www\.|https?://)[^\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', 'URL', 'g'), '@[^\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', 'USERTAGGING', 'g'), '#([^\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+)', '\1', 'g'), '!"#$%&''()*+,-./:;<=>?@[\]^_`{|}~', '') AS p FROM etok_h),
etok_f AS (SELECT *, regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(p, '([‘’“”])', ' \1 ', 'g'), '\b(can)(not)\b', '\1 \2', 'g'), '\b(gim)(me)\b', '\1 \2', 'g'), '\b(gon)(na)\b', '\1 \2', 'g'), '\b(got)(ta)\b', '\1 \2', 'g'), '\b(lem)(me)\b', '\1 \2', 'g'), '\b(wan)(na)([\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]|$)', '\1 \2\3', 'g') AS f FROM etok_p),
etok AS (SELECT row_number() OVER () AS rid, tweet_id, polarity, query, list_transform(list_filter(regexp_split_to_array(f, '[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+'), lambda t: t <> '' AND NOT list_contains(['i', 'me', 'my', 'myself', 'we', 'our', 'ours', 'ourselves', 'you', 'your', 'yours', 'yourself', 'yourselves', 'he', 'him', 'his', 'himself', 'she', 'her', 'hers', 'herself', 'it', 'its', 'itself', 'they', 'them', 'their', 'theirs', 'themselves', 'what', 'which', 'who', 'whom', 'this', 'that', 'these', 'those', 'am', 'is', 'are', 'was', 'were', 'be', 'been', 'being', 'have', 'has', 'had', 'having', 'do', 'does', 'did', 'doing', 'a', 'an', 'the', 'and', 'but', 'if', 'or', 'because', 'as', 'until', 'while', 'of', 'at', 'by', 'for', 'with', 'about', 'against', 'between', 'into', 'through', 'during', 'before', 'after', 'above', 'below', 'to', 'from', 'up', 'down', 'in', 'out', 'on', 'off', 'over', 'under', 'again', 'further', 'then', 'once', 'here', 'there', 'when', 'where', 'why', 'how', 'all', 'any', 'both', 'each', 'few', 'more', 'most', 'other', 'some', 'such', 'no', 'nor', 'not', 'only', 'own', 'same', 'so', 'than', 'too', 'very', 's', 't', 'can', 'will', 'just', 'don', 'should', 'now', 'i''ll', 'you''ll', 'he''ll', 'she''ll', 'we''ll', 'they''ll', 'i''d', 'you''d', 'he''d', 'she''d', 'we''d', 'they''d', 'i''m', 'you''re', 'he''s', 'she''s', 'it''s', 'we''re', 'they''re', 'i''ve', 'we''ve', 'you''ve', 'they''ve', 'isn''t', 'aren''t', 'wasn''t', 'weren''t', 'haven''t', 'hasn''t', 'hadn''t', 'don''t', 'doesn''t', 'didn''t', 'won''t', 'wouldn''t', 'shan''t', 'shouldn''t', 'mustn''t', 'can''t', 'couldn''t', 'cannot', 'could', 'here''s', 'how''s', 'let''s', 'ought', 'that''s', 'there''s', 'what''s', 'when''s', 'where''s', 'who''s', 'why''s', 'would'], t) AND t NOT IN ('URL', 'USERTAGGING')), lambda t: lower(t)) AS tokens FROM etok_f),
occ AS (SELECT rid, polarity, unnest(tokens) AS term FROM tok),
vocab AS (SELECT term, count(*)::BIGINT AS frequency, count(DISTINCT rid)::BIGINT AS doc_freq FROM occ GROUP BY term),
cls AS (SELECT polarity, count(*) AS n_c, sum(len(tokens)) AS t_c FROM tok GROUP BY polarity),
cls_idx AS (SELECT *, row_number() OVER (ORDER BY n_c DESC, polarity::VARCHAR) - 1 AS label_index FROM cls),
tot AS (SELECT sum(n_c) AS n, count(*) AS k FROM cls),
vsize AS (SELECT count(*) AS v FROM vocab),
wc AS (SELECT polarity, term, count(*) AS cnt FROM occ GROUP BY polarity, term),
model AS (
  SELECT c.polarity, v.term, ln((coalesce(wc.cnt, 0) + 1.0) / (c.t_c + vsize.v * 1.0)) AS log_prob
  FROM vocab v CROSS JOIN cls c CROSS JOIN vsize
  LEFT JOIN wc ON wc.polarity = c.polarity AND wc.term = v.term),
priors AS (SELECT c.polarity, ln((c.n_c + 1.0) / (tot.n + tot.k * 1.0)) AS log_prob FROM cls c CROSS JOIN tot),
docs AS (SELECT polarity, term, count(DISTINCT rid) AS d FROM occ GROUP BY polarity, term),
bp AS (
  SELECT c.polarity, v.term, (coalesce(d.d, 0) + 0.5) / (c.n_c + 1.0) AS p
  FROM vocab v CROSS JOIN cls c LEFT JOIN docs d ON d.polarity = c.polarity AND d.term = v.term),
epres AS (SELECT DISTINCT rid, unnest(tokens) AS term FROM etok),
bscores AS (
  SELECT e.rid, c.polarity,
         ln((c.n_c + 0.5) / (tot.n + tot.k * 0.5))
         + (SELECT sum(CASE WHEN ep.term IS NOT NULL THEN ln(bp.p) ELSE ln(1 - bp.p) END)
            FROM bp LEFT JOIN epres ep ON ep.rid = e.rid AND ep.term = bp.term
            WHERE bp.polarity = c.polarity) AS score
  FROM etok e CROSS JOIN cls c CROSS JOIN tot),
mx AS (SELECT rid, max(score) AS m FROM bscores GROUP BY rid),
ex AS (SELECT s.rid, s.polarity, exp(s.score - mx.m) AS e FROM bscores s JOIN mx USING (rid)),
post AS (
  SELECT ex.rid, ex.polarity, ex.e / sum(ex.e) OVER (PARTITION BY ex.rid) AS p, ci.label_index
  FROM ex JOIN cls_idx ci USING (polarity)),
best AS (
  SELECT rid, polarity AS predicted, p AS probability FROM (
    SELECT *, row_number() OVER (PARTITION BY rid ORDER BY p DESC, label_index) AS r FROM post) WHERE r = 1),
pos AS (SELECT rid, p AS prob_positive FROM post WHERE polarity = 4),
scored AS (
  SELECT e.rid, e.tweet_id, e.polarity AS label, e.query, pos.prob_positive,
         b.probability, b.predicted,
         CASE WHEN b.probability < 0.7 THEN 2 ELSE b.predicted END AS label_predicted
  FROM etok e JOIN best b USING (rid) LEFT JOIN pos USING (rid))
SELECT tweet_id, label, prob_positive, probability, label_predicted FROM scored
