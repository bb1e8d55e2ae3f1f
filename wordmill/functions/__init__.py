"""Column expressions: positional fields, tokens, feed times, hashtags, numbers, the stemmer."""
