WITH {tweets},
per AS (SELECT DISTINCT user_id FROM tw WHERE user_id IS NOT NULL),
l AS (
    SELECT user_id, count(*) FILTER (WHERE sentiment = 'Positive') AS positive,
           count(*) FILTER (WHERE sentiment = 'Negative') AS negative
    FROM lab WHERE user_id IS NOT NULL GROUP BY user_id
),
u AS (
    SELECT user_id, coalesce(positive, 0)::BIGINT AS positive, coalesce(negative, 0)::BIGINT AS negative
    FROM per LEFT JOIN l USING (user_id)
)
SELECT row_number() OVER (ORDER BY positive - negative DESC, user_id)::INTEGER AS rank,
       user_id, positive - negative AS net, positive, negative
FROM u ORDER BY rank LIMIT 100
