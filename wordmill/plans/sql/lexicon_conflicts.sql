WITH w AS (
    SELECT nullif(split_part(line, chr(9), 1), '') AS word, 1 AS g, 0 AS b FROM good_words
    UNION ALL SELECT nullif(split_part(line, chr(9), 1), ''), 0, 1 FROM bad_words
),
per AS (SELECT word, sum(g)::BIGINT AS good, sum(b)::BIGINT AS bad FROM w WHERE word IS NOT NULL GROUP BY word)
SELECT word, good, bad, good - bad AS net FROM per WHERE (good > 0 AND bad > 0) OR good > 1 OR bad > 1
