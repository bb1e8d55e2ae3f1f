WITH {tweets}
SELECT file, line_no, word, score::INTEGER AS score FROM tok JOIN lex USING (word)
