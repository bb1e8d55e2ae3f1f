WITH {ads}
SELECT id, list(word ORDER BY word) AS words FROM ctok GROUP BY id
