WITH {ads},
f AS (SELECT word, count(DISTINCT id)::BIGINT AS ads, count(*)::BIGINT AS occurrences FROM ctok WHERE id IS NOT NULL GROUP BY word)
SELECT row_number() OVER (ORDER BY ads DESC, occurrences DESC, word)::INTEGER AS rank, word, ads, occurrences
FROM f ORDER BY rank LIMIT 100
