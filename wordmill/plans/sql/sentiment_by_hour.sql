WITH {tweets},
t AS (
    SELECT tweet_id, date_trunc('hour', created_at) AS hour FROM tw
),
per AS (SELECT hour, count(*)::BIGINT AS tweets FROM t WHERE hour IS NOT NULL GROUP BY hour),
l AS (
    SELECT hour, count(*) FILTER (WHERE sentiment = 'Positive') AS positive,
           count(*) FILTER (WHERE sentiment = 'Negative') AS negative,
           count(*) FILTER (WHERE sentiment = 'Neutral') AS neutral
    FROM lab JOIN t USING (tweet_id) WHERE hour IS NOT NULL GROUP BY hour
)
SELECT hour, tweets, coalesce(positive, 0)::BIGINT AS positive, coalesce(negative, 0)::BIGINT AS negative,
       coalesce(neutral, 0)::BIGINT AS neutral
FROM per LEFT JOIN l USING (hour)
