"""Readers for raw line tables, word lists and dictionaries, and text writers for results."""

from wordmill.sources.lines import (
    TWEET_FIELDS,
    dictionary,
    lexicon,
    parse_ad_lines,
    parse_tweet_lines,
    read_lines,
    read_lines_table,
    read_text_lines,
    stop_words,
    word_list,
    word_lists,
)
from wordmill.sources.sinks import bag_lines, tsv_lines, write_lines

__all__ = [
    "TWEET_FIELDS",
    "bag_lines",
    "dictionary",
    "lexicon",
    "parse_ad_lines",
    "parse_tweet_lines",
    "read_lines",
    "read_lines_table",
    "read_text_lines",
    "stop_words",
    "tsv_lines",
    "word_list",
    "word_lists",
    "write_lines",
]
