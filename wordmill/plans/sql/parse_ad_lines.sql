WITH {ads}
SELECT file, line_no, id, text FROM ad
