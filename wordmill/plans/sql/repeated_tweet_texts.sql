WITH l AS (
    SELECT file, line_no, any_value(nullif(split_part(line, '|', 10), '')) AS text,
           any_value(nullif(split_part(line, '|', 2), '')) AS user_id
    FROM tweet_lines GROUP BY file, line_no
)
SELECT text, count(*)::BIGINT AS tweets, count(DISTINCT user_id)::BIGINT AS users
FROM l WHERE text IS NOT NULL GROUP BY text HAVING count(*) >= 2
