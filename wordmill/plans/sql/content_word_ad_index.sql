WITH {ads},
s AS (SELECT DISTINCT id, word FROM ctok WHERE id IS NOT NULL)
SELECT word, list(id ORDER BY id) AS ids, count(*)::BIGINT AS ads FROM s GROUP BY word
