WITH {ads}
SELECT word,
       CASE WHEN regexp_full_match(word, '-?([0-9]+(e-?[0-9]+)?|0x[0-9a-f]+p-?[0-9]+)[fd]?') THEN 'number'
            WHEN word IN (SELECT word FROM dict) THEN 'known' ELSE 'unknown' END AS kind,
       count(*)::BIGINT AS occurrences, count(DISTINCT id)::BIGINT AS ads
FROM ctok GROUP BY word
