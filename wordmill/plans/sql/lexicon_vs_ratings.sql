WITH r AS (
    SELECT file, line_no, label, count(*) AS c FROM tweet_ratings WHERE label IS NOT NULL GROUP BY file, line_no, label
),
m AS (SELECT *, rank() OVER (PARTITION BY file, line_no ORDER BY c DESC) AS rk FROM r),
top AS (SELECT file, line_no, any_value(label) AS label FROM m WHERE rk = 1 GROUP BY file, line_no HAVING count(*) = 1),
l AS (
    SELECT file, line_no, any_value(nullif(split_part(line, '|', 10), '')) AS text
    FROM tweet_lines WHERE (file, line_no) IN (SELECT (file, line_no) FROM top) GROUP BY file, line_no
),
j AS (SELECT top.file, top.line_no, top.label, l.text FROM top JOIN l USING (file, line_no)),
tok AS (
    SELECT file, line_no, unnest(list_transform(regexp_extract_all(text, '[A-Za-z0-9-]+'), lambda x: lower(x))) AS word FROM j
),
lex AS (
    SELECT nullif(split_part(line, chr(9), 1), '') AS word, 1 AS score FROM good_words
    UNION ALL SELECT nullif(split_part(line, chr(9), 1), ''), -1 FROM bad_words
),
sc AS (SELECT file, line_no, sum(score) AS s FROM tok JOIN lex USING (word) GROUP BY file, line_no)
SELECT label AS rated,
       CASE WHEN s > 0 THEN 'positive' WHEN s < 0 THEN 'negative' ELSE 'neutral' END AS predicted,
       count(*)::BIGINT AS tweets
FROM j LEFT JOIN sc USING (file, line_no) GROUP BY 1, 2
