WITH {ads}
SELECT word, count(DISTINCT id)::BIGINT AS ads, count(*)::BIGINT AS occurrences FROM ctok WHERE id IS NOT NULL GROUP BY word
