WITH {tweets}
SELECT file, line_no, word FROM tok
