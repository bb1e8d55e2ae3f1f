WITH {tweets},
tags AS (
    SELECT DISTINCT tweet_id, lower(unnest(regexp_extract_all(text, '#([A-Za-z0-9_]+)', 1))) AS tag FROM tw
)
SELECT tag, count(*)::BIGINT AS tweets,
       count(*) FILTER (WHERE sentiment = 'Positive')::BIGINT AS positive,
       count(*) FILTER (WHERE sentiment = 'Negative')::BIGINT AS negative
FROM tags LEFT JOIN lab USING (tweet_id) GROUP BY tag
