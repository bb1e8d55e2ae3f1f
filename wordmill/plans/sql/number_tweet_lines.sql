SELECT row_number() OVER (ORDER BY file, line_no)::BIGINT AS id, file, line_no,
       nullif(split_part(line, '|', 10), '') AS text
FROM tweet_lines
