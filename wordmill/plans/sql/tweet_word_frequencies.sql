WITH {tweets}
SELECT word, count(*)::BIGINT AS occurrences, count(DISTINCT tweet_id)::BIGINT AS tweets FROM tok GROUP BY word
