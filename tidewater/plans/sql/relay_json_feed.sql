-- Feed posts in English that name a track word or lie in the box, as tab-joined
-- relay lines: id, date, the relay settings, handle and HTML-free text.
WITH posts AS (
WITH p AS (
    SELECT received_at, payload FROM post_json
    WHERE json_valid(payload) AND json_type(payload) = 'OBJECT'
  ), v AS (
    SELECT received_at, payload,
           json_type(payload, '$.id') AS id_type,
           CASE WHEN json_type(payload, '$.full_text') = 'VARCHAR' THEN json_extract_string(payload, '$.full_text')
                WHEN json_type(payload, '$.text') = 'VARCHAR' THEN json_extract_string(payload, '$.text') END AS text
    FROM p
  )
  SELECT received_at, json_extract(payload, '$.id')::BIGINT AS tweet_id,
         coalesce(json_extract_string(payload, '$.created_at'), '') AS created_at,
         coalesce(json_extract_string(payload, '$.user.screen_name'), '') AS screen_name,
         text, json_extract_string(payload, '$.lang') AS lang,
         coalesce(json_extract_string(payload, '$.entities.hashtags[*].text'), []::VARCHAR[]) AS hashtags,
         json_extract(payload, '$.coordinates.coordinates[0]')::DOUBLE AS lon,
         json_extract(payload, '$.coordinates.coordinates[1]')::DOUBLE AS lat
  FROM v WHERE id_type IN ('BIGINT', 'UBIGINT') AND text IS NOT NULL
)
SELECT received_at, concat_ws(chr(9), translate(coalesce(tweet_id::VARCHAR, ''), chr(10) || chr(13) || chr(9), '   '), translate(coalesce(created_at, ''), chr(10) || chr(13) || chr(9), '   '), translate(coalesce('[{''track'': [''heatwave'', ''ferry'']}, {''language'': ''en''}, {''locations'': ''-130,-20,100,50''}]', ''), chr(10) || chr(13) || chr(9), '   '), translate(coalesce(screen_name, ''), chr(10) || chr(13) || chr(9), '   '), translate(coalesce(CASE WHEN contains(regexp_replace(regexp_replace(regexp_replace(regexp_replace(text, '(?is)<script(?:[\s/][^>]*)?>.*?(?:</script[^>]*>|\z)', '', 'g'), '(?is)<style(?:[\s/][^>]*)?>.*?(?:</style[^>]*>|\z)', '', 'g'), '(?s)<!--.*?(?:-->|\z)', '', 'g'), '<[A-Za-z/!][^>]*>', '', 'g'), '&#') THEN array_to_string(list_transform(range(1, len(regexp_split_to_array(regexp_replace(regexp_replace(regexp_replace(regexp_replace(text, '(?is)<script(?:[\s/][^>]*)?>.*?(?:</script[^>]*>|\z)', '', 'g'), '(?is)<style(?:[\s/][^>]*)?>.*?(?:</style[^>]*>|\z)', '', 'g'), '(?s)<!--.*?(?:-->|\z)', '', 'g'), '<[A-Za-z/!][^>]*>', '', 'g'), '&(?:#[0-9]+;?|#[xX][0-9a-fA-F]+;?|quot;|QUOT;|apos;|lt;|LT;|gt;|GT;|nbsp;|copy;|COPY;|reg;|REG;|trade;|hellip;|mdash;|ndash;|lsquo;|rsquo;|ldquo;|rdquo;|laquo;|raquo;|middot;|bull;|deg;|euro;|pound;|amp;|AMP;)')) + 1), lambda i: regexp_split_to_array(regexp_replace(regexp_replace(regexp_replace(regexp_replace(text, '(?is)<script(?:[\s/][^>]*)?>.*?(?:</script[^>]*>|\z)', '', 'g'), '(?is)<style(?:[\s/][^>]*)?>.*?(?:</style[^>]*>|\z)', '', 'g'), '(?s)<!--.*?(?:-->|\z)', '', 'g'), '<[A-Za-z/!][^>]*>', '', 'g'), '&(?:#[0-9]+;?|#[xX][0-9a-fA-F]+;?|quot;|QUOT;|apos;|lt;|LT;|gt;|GT;|nbsp;|copy;|COPY;|reg;|REG;|trade;|hellip;|mdash;|ndash;|lsquo;|rsquo;|ldquo;|rdquo;|laquo;|raquo;|middot;|bull;|deg;|euro;|pound;|amp;|AMP;)')[i] || coalesce(list_transform(regexp_extract_all(regexp_replace(regexp_replace(regexp_replace(regexp_replace(text, '(?is)<script(?:[\s/][^>]*)?>.*?(?:</script[^>]*>|\z)', '', 'g'), '(?is)<style(?:[\s/][^>]*)?>.*?(?:</style[^>]*>|\z)', '', 'g'), '(?s)<!--.*?(?:-->|\z)', '', 'g'), '<[A-Za-z/!][^>]*>', '', 'g'), '&(?:#[0-9]+;?|#[xX][0-9a-fA-F]+;?|quot;|QUOT;|apos;|lt;|LT;|gt;|GT;|nbsp;|copy;|COPY;|reg;|REG;|trade;|hellip;|mdash;|ndash;|lsquo;|rsquo;|ldquo;|rdquo;|laquo;|raquo;|middot;|bull;|deg;|euro;|pound;|amp;|AMP;)'), lambda r: CASE WHEN starts_with(r, '&#') THEN CASE WHEN (length(regexp_extract(r, '^&#[xX]?0*([0-9a-fA-F]+)', 1)) > CASE WHEN regexp_matches(r, '^&#[xX]') THEN 6 ELSE 7 END) OR (CASE WHEN regexp_matches(r, '^&#[xX]') THEN TRY_CAST('0x' || regexp_extract(r, '^&#[xX]?0*([0-9a-fA-F]+)', 1) AS BIGINT) ELSE TRY_CAST(regexp_extract(r, '^&#[xX]?0*([0-9a-fA-F]+)', 1) AS BIGINT) END) > 1114111 OR (CASE WHEN regexp_matches(r, '^&#[xX]') THEN TRY_CAST('0x' || regexp_extract(r, '^&#[xX]?0*([0-9a-fA-F]+)', 1) AS BIGINT) ELSE TRY_CAST(regexp_extract(r, '^&#[xX]?0*([0-9a-fA-F]+)', 1) AS BIGINT) END) BETWEEN 55296 AND 57343 OR (CASE WHEN regexp_matches(r, '^&#[xX]') THEN TRY_CAST('0x' || regexp_extract(r, '^&#[xX]?0*([0-9a-fA-F]+)', 1) AS BIGINT) ELSE TRY_CAST(regexp_extract(r, '^&#[xX]?0*([0-9a-fA-F]+)', 1) AS BIGINT) END) = 0 THEN chr(65533) WHEN (CASE WHEN regexp_matches(r, '^&#[xX]') THEN TRY_CAST('0x' || regexp_extract(r, '^&#[xX]?0*([0-9a-fA-F]+)', 1) AS BIGINT) ELSE TRY_CAST(regexp_extract(r, '^&#[xX]?0*([0-9a-fA-F]+)', 1) AS BIGINT) END) = 13 THEN chr(13) WHEN (CASE WHEN regexp_matches(r, '^&#[xX]') THEN TRY_CAST('0x' || regexp_extract(r, '^&#[xX]?0*([0-9a-fA-F]+)', 1) AS BIGINT) ELSE TRY_CAST(regexp_extract(r, '^&#[xX]?0*([0-9a-fA-F]+)', 1) AS BIGINT) END) BETWEEN 128 AND 159 THEN ['€', chr(129), '‚', 'ƒ', '„', '…', '†', '‡', 'ˆ', '‰', 'Š', '‹', 'Œ', chr(141), 'Ž', chr(143), chr(144), '‘', '’', '“', '”', '•', '–', '—', '˜', '™', 'š', '›', 'œ', chr(157), 'ž', 'Ÿ'][(CASE WHEN regexp_matches(r, '^&#[xX]') THEN TRY_CAST('0x' || regexp_extract(r, '^&#[xX]?0*([0-9a-fA-F]+)', 1) AS BIGINT) ELSE TRY_CAST(regexp_extract(r, '^&#[xX]?0*([0-9a-fA-F]+)', 1) AS BIGINT) END) - 127] WHEN (CASE WHEN regexp_matches(r, '^&#[xX]') THEN TRY_CAST('0x' || regexp_extract(r, '^&#[xX]?0*([0-9a-fA-F]+)', 1) AS BIGINT) ELSE TRY_CAST(regexp_extract(r, '^&#[xX]?0*([0-9a-fA-F]+)', 1) AS BIGINT) END) BETWEEN 1 AND 8 OR (CASE WHEN regexp_matches(r, '^&#[xX]') THEN TRY_CAST('0x' || regexp_extract(r, '^&#[xX]?0*([0-9a-fA-F]+)', 1) AS BIGINT) ELSE TRY_CAST(regexp_extract(r, '^&#[xX]?0*([0-9a-fA-F]+)', 1) AS BIGINT) END) = 11 OR (CASE WHEN regexp_matches(r, '^&#[xX]') THEN TRY_CAST('0x' || regexp_extract(r, '^&#[xX]?0*([0-9a-fA-F]+)', 1) AS BIGINT) ELSE TRY_CAST(regexp_extract(r, '^&#[xX]?0*([0-9a-fA-F]+)', 1) AS BIGINT) END) BETWEEN 14 AND 31 OR (CASE WHEN regexp_matches(r, '^&#[xX]') THEN TRY_CAST('0x' || regexp_extract(r, '^&#[xX]?0*([0-9a-fA-F]+)', 1) AS BIGINT) ELSE TRY_CAST(regexp_extract(r, '^&#[xX]?0*([0-9a-fA-F]+)', 1) AS BIGINT) END) BETWEEN 127 AND 159 OR (CASE WHEN regexp_matches(r, '^&#[xX]') THEN TRY_CAST('0x' || regexp_extract(r, '^&#[xX]?0*([0-9a-fA-F]+)', 1) AS BIGINT) ELSE TRY_CAST(regexp_extract(r, '^&#[xX]?0*([0-9a-fA-F]+)', 1) AS BIGINT) END) BETWEEN 64976 AND 65007 OR ((CASE WHEN regexp_matches(r, '^&#[xX]') THEN TRY_CAST('0x' || regexp_extract(r, '^&#[xX]?0*([0-9a-fA-F]+)', 1) AS BIGINT) ELSE TRY_CAST(regexp_extract(r, '^&#[xX]?0*([0-9a-fA-F]+)', 1) AS BIGINT) END) % 65536) >= 65534 THEN '' ELSE chr((CASE WHEN regexp_matches(r, '^&#[xX]') THEN TRY_CAST('0x' || regexp_extract(r, '^&#[xX]?0*([0-9a-fA-F]+)', 1) AS BIGINT) ELSE TRY_CAST(regexp_extract(r, '^&#[xX]?0*([0-9a-fA-F]+)', 1) AS BIGINT) END)::INTEGER) END ELSE CASE r WHEN '&quot;' THEN '"' WHEN '&QUOT;' THEN '"' WHEN '&apos;' THEN '''' WHEN '&lt;' THEN '<' WHEN '&LT;' THEN '<' WHEN '&gt;' THEN '>' WHEN '&GT;' THEN '>' WHEN '&nbsp;' THEN chr(160) WHEN '&copy;' THEN '©' WHEN '&COPY;' THEN '©' WHEN '&reg;' THEN '®' WHEN '&REG;' THEN '®' WHEN '&trade;' THEN '™' WHEN '&hellip;' THEN '…' WHEN '&mdash;' THEN '—' WHEN '&ndash;' THEN '–' WHEN '&lsquo;' THEN '‘' WHEN '&rsquo;' THEN '’' WHEN '&ldquo;' THEN '“' WHEN '&rdquo;' THEN '”' WHEN '&laquo;' THEN '«' WHEN '&raquo;' THEN '»' WHEN '&middot;' THEN '·' WHEN '&bull;' THEN '•' WHEN '&deg;' THEN '°' WHEN '&euro;' THEN '€' WHEN '&pound;' THEN '£' WHEN '&amp;' THEN '&' WHEN '&AMP;' THEN '&' END END)[i], '')), '') ELSE replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(text, '(?is)<script(?:[\s/][^>]*)?>.*?(?:</script[^>]*>|\z)', '', 'g'), '(?is)<style(?:[\s/][^>]*)?>.*?(?:</style[^>]*>|\z)', '', 'g'), '(?s)<!--.*?(?:-->|\z)', '', 'g'), '<[A-Za-z/!][^>]*>', '', 'g'), '&quot;', '"'), '&QUOT;', '"'), '&apos;', ''''), '&lt;', '<'), '&LT;', '<'), '&gt;', '>'), '&GT;', '>'), '&nbsp;', chr(160)), '&copy;', '©'), '&COPY;', '©'), '&reg;', '®'), '&REG;', '®'), '&trade;', '™'), '&hellip;', '…'), '&mdash;', '—'), '&ndash;', '–'), '&lsquo;', '‘'), '&rsquo;', '’'), '&ldquo;', '“'), '&rdquo;', '”'), '&laquo;', '«'), '&raquo;', '»'), '&middot;', '·'), '&bull;', '•'), '&deg;', '°'), '&euro;', '€'), '&pound;', '£'), '&amp;', '&'), '&AMP;', '&') END, ''), chr(10) || chr(13) || chr(9), '   ')) AS line
FROM posts
WHERE lang = 'en' AND (
  regexp_matches(lower(text), '(^|[^\pL\pN_])(heatwave|ferry)([^\pL\pN_]|$)')
  OR (lon BETWEEN -130 AND 100 AND lat BETWEEN -20 AND 50))
