SELECT file, line_no,
       CASE WHEN line = '' THEN 'blank'
            WHEN length(line) - length(replace(line, '|', '')) < 9 THEN 'short'
            WHEN length(line) - length(replace(line, '|', '')) > 9 THEN 'long'
            WHEN NOT regexp_full_match(split_part(line, '|', 1),
                   '(Mon|Tue|Wed|Thu|Fri|Sat|Sun) [A-Z][a-z][a-z] [0-9][0-9] [0-9][0-9]:[0-9][0-9]:[0-9][0-9] [-+][0-9]{4} [0-9]{4}')
                 OR try_strptime(split_part(line, '|', 1), '%a %b %d %H:%M:%S %z %Y') IS NULL THEN 'bad_time'
            WHEN NOT regexp_full_match(split_part(line, '|', 2), '[0-9]+') THEN 'no_user'
            WHEN split_part(line, '|', 10) = '' THEN 'no_text'
            ELSE 'ok' END AS status
FROM tweet_lines
