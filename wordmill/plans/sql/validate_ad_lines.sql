SELECT file, line_no,
       CASE WHEN line = '' THEN 'blank'
            WHEN NOT regexp_full_match(split_part(line, ',', 1), '[0-9A-Fa-f]{8}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{12}') THEN 'bad_id'
            WHEN length(line) - length(replace(line, ',', '')) = 0 OR replace(split_part(line, ',', 2), '"', '') = '' THEN 'no_text'
            WHEN length(line) - length(replace(line, ',', '')) >= 2 THEN 'cut'
            ELSE 'ok' END AS status
FROM ad_lines
