WITH {tweets}
SELECT file, line_no, score, sentiment FROM lab
