SELECT DISTINCT line AS word FROM dict_words
