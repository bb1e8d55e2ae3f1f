WITH {ads},
unk AS (
    SELECT DISTINCT word FROM ctok
    WHERE NOT regexp_full_match(word, '-?([0-9]+(e-?[0-9]+)?|0x[0-9a-f]+p-?[0-9]+)[fd]?')
      AND word NOT IN (SELECT word FROM dict)
),
pairs AS (SELECT u.word, d.word AS match, levenshtein(u.word, d.cmp) AS distance FROM unk u, dict_ascii d)
SELECT word, first(match ORDER BY distance, match) AS match, min(distance)::INTEGER AS distance FROM pairs GROUP BY word
