-- Shared definitions for the tweet checks: one tweet per feed line, its fields, tokens
-- and the scored lexicon.
tw AS (
    SELECT file, line_no, row_number() OVER () AS tweet_id,
           nullif(split_part(line, '|', 1), '') AS f1,
           CASE WHEN regexp_full_match(split_part(line, '|', 1),
                    '(Mon|Tue|Wed|Thu|Fri|Sat|Sun) [A-Z][a-z][a-z] [0-9][0-9] [0-9][0-9]:[0-9][0-9]:[0-9][0-9] [-+][0-9]{4} [0-9]{4}')
                THEN try_strptime(split_part(line, '|', 1), '%a %b %d %H:%M:%S %z %Y') AT TIME ZONE 'UTC' END AS created_at,
           nullif(split_part(line, '|', 2), '') AS user_id,
           nullif(split_part(line, '|', 10), '') AS text
    FROM tweet_lines
),
tok AS (
    SELECT tweet_id, file, line_no, user_id,
           unnest(list_transform(regexp_extract_all(text, '[A-Za-z0-9-]+'), lambda x: lower(x))) AS word
    FROM tw
),
lex AS (
    SELECT nullif(split_part(line, chr(9), 1), '') AS word, 1 AS score FROM good_words
    UNION ALL
    SELECT nullif(split_part(line, chr(9), 1), '') AS word, -1 AS score FROM bad_words
),
sc AS (
    SELECT tweet_id, any_value(file) AS file, any_value(line_no) AS line_no, any_value(user_id) AS user_id,
           sum(score)::BIGINT AS score
    FROM tok JOIN lex USING (word)
    GROUP BY tweet_id
),
lab AS (
    SELECT *, CASE WHEN score > 0 THEN 'Positive' WHEN score < 0 THEN 'Negative' ELSE 'Neutral' END AS sentiment
    FROM sc
)
