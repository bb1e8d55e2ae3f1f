SELECT 'good' AS list, nullif(split_part(line, chr(9), 1), '') AS word FROM good_words
UNION ALL SELECT 'bad', nullif(split_part(line, chr(9), 1), '') FROM bad_words
UNION ALL SELECT 'stop', nullif(split_part(line, chr(9), 1), '') FROM stop_words
