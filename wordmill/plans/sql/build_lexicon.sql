WITH {tweets}
SELECT word, score::INTEGER AS score FROM lex
