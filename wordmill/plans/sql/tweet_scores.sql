WITH {tweets}
SELECT file, line_no, score FROM sc
