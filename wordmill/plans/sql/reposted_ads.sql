WITH {ads}
SELECT id, count(DISTINCT file)::BIGINT AS files, count(*)::BIGINT AS rows, count(DISTINCT text)::BIGINT AS texts,
       min(file) AS first_file, max(file) AS last_file
FROM ad WHERE id IS NOT NULL GROUP BY id HAVING count(DISTINCT file) > 1
