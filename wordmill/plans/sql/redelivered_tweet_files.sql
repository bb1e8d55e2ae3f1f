WITH c AS (SELECT file, line_no, count(*) AS c FROM tweet_lines GROUP BY file, line_no)
SELECT file, sum(c)::BIGINT AS rows, count(*)::BIGINT AS lines, max(c)::BIGINT AS copies FROM c GROUP BY file HAVING max(c) > 1
