WITH {tweets},
t AS (
    SELECT file, line_no, created_at,
           strptime(regexp_extract(file, '^feed/([0-9]{4}-[0-9]{2}-[0-9]{2})/([0-9]{2})/', 1) || ' ' ||
                    regexp_extract(file, '^feed/([0-9]{4}-[0-9]{2}-[0-9]{2})/([0-9]{2})/', 2), '%Y-%m-%d %H') AS start
    FROM tw
)
SELECT file, line_no, created_at, floor(epoch(start) / 60 - epoch(created_at) / 60)::BIGINT AS lag_minutes
FROM t WHERE created_at < start - INTERVAL 1 HOUR
