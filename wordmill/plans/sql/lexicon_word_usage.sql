WITH {tweets},
net AS (SELECT word, sum(score)::BIGINT AS net FROM lex WHERE word IS NOT NULL GROUP BY word)
SELECT word, any_value(net) AS net, count(*)::BIGINT AS occurrences, count(DISTINCT tweet_id)::BIGINT AS tweets
FROM tok JOIN net USING (word) GROUP BY word
