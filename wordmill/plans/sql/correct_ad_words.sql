WITH {ads},
occ AS (SELECT word, count(*)::BIGINT AS occurrences FROM ctok GROUP BY word),
k AS (
    SELECT word, occurrences,
           CASE WHEN regexp_full_match(word, '-?([0-9]+(e-?[0-9]+)?|0x[0-9a-f]+p-?[0-9]+)[fd]?') THEN 'number'
                WHEN word IN (SELECT word FROM dict) THEN 'known' ELSE 'nearest' END AS rule
    FROM occ
),
near AS (
    SELECT k.word, first(d.word ORDER BY levenshtein(k.word, d.cmp), d.word) AS match,
           min(levenshtein(k.word, d.cmp))::INTEGER AS distance
    FROM k, dict_ascii d WHERE k.rule = 'nearest' GROUP BY k.word
)
SELECT k.word, CASE WHEN rule = 'nearest' THEN near.match ELSE k.word END AS corrected, rule,
       CASE WHEN rule = 'nearest' THEN near.distance ELSE 0 END AS distance, occurrences
FROM k LEFT JOIN near USING (word)
