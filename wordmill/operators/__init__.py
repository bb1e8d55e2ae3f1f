"""Reusable relational steps: lexicon joins, dense numbering, nearest dictionary entries,
bit-parallel edit distance and block co-occurrence counts."""
