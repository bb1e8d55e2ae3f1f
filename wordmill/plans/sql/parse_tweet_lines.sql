SELECT file, line_no,
       nullif(split_part(line, '|', 1), '') AS f1, nullif(split_part(line, '|', 2), '') AS f2,
       nullif(split_part(line, '|', 3), '') AS f3, nullif(split_part(line, '|', 4), '') AS f4,
       nullif(split_part(line, '|', 5), '') AS f5, nullif(split_part(line, '|', 6), '') AS f6,
       nullif(split_part(line, '|', 7), '') AS f7, nullif(split_part(line, '|', 8), '') AS f8,
       nullif(split_part(line, '|', 9), '') AS f9, nullif(split_part(line, '|', 10), '') AS text
FROM tweet_lines
