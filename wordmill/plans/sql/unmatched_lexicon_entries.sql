WITH {tweets},
per AS (
    SELECT word, max(score > 0) AS in_good, max(score < 0) AS in_bad
    FROM lex WHERE word IS NOT NULL AND word <> '' GROUP BY word
)
SELECT word,
       CASE WHEN in_good AND in_bad THEN 'both' WHEN in_good THEN 'good' ELSE 'bad' END AS list,
       CASE WHEN regexp_full_match(word, '[a-z0-9-]+') THEN 'unused' ELSE 'unreachable' END AS reason
FROM per WHERE word NOT IN (SELECT word FROM tok WHERE word IS NOT NULL)
