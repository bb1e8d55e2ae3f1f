WITH {ads},
c AS (SELECT id, word, count(*) AS n FROM ctok WHERE id IS NOT NULL GROUP BY id, word),
t AS (SELECT id, sum(n) AS total FROM c GROUP BY id),
d AS (SELECT word, count(*) AS df FROM c GROUP BY word),
nn AS (SELECT count(DISTINCT id) AS n_ids FROM c)
SELECT c.id, c.word, c.n / t.total AS tf, ln(nn.n_ids / d.df) AS idf, (c.n / t.total) * ln(nn.n_ids / d.df) AS tfidf
FROM c JOIN t USING (id) JOIN d USING (word), nn
