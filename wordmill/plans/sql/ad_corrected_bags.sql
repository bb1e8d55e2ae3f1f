WITH {ads},
v AS (SELECT DISTINCT word FROM ctok),
k AS (
    SELECT word, regexp_full_match(word, '-?([0-9]+(e-?[0-9]+)?|0x[0-9a-f]+p-?[0-9]+)[fd]?')
                 OR word IN (SELECT word FROM dict) AS keep
    FROM v
),
near AS (
    SELECT k.word, first(d.word ORDER BY levenshtein(k.word, d.cmp), d.word) AS match
    FROM k, dict_ascii d WHERE NOT k.keep GROUP BY k.word
),
fix AS (SELECT k.word, CASE WHEN keep THEN k.word ELSE near.match END AS corrected FROM k LEFT JOIN near USING (word))
SELECT id, list(corrected ORDER BY corrected) AS words FROM ctok JOIN fix USING (word) GROUP BY id
