WITH {ads},
b AS (SELECT id, list(word ORDER BY word) AS words FROM ctok GROUP BY id)
SELECT coalesce(id, '') || chr(9) || '{' || array_to_string(list_transform(words, lambda w: '(' || w || ')'), ',') || '}' AS line
FROM b
