"""Raw line tables and the positional loaders the jobs use on them.

A line table holds landed file lines exactly as they arrived: ``file``, ``line_no`` and
``line``. Loaders split a line by position, like a delimited-text loader with a fixed
schema: short lines are padded with NULL, extra fields are dropped and empty fields are
NULL. Nothing is trimmed, case-folded or deduplicated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordmill.functions.text import field, first_tab_field

# The tweet feed schema: nine leading fields (time, user id, handle, name, location and
# four unused ones) followed by the tweet text.
TWEET_FIELDS = ("f1", "f2", "f3", "f4", "f5", "f6", "f7", "f8", "f9", "text")


def read_lines_table(spark: SparkSession, path: str) -> DataFrame:
    """A stored line table (parquet with file, line_no, line)."""
    return spark.read.parquet(path)


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Plain text files (a file or a folder) as a line table: ``file``, ``line_no`` and
    ``line``. Text files carry no line numbers, so ``line_no`` is NULL; every job that
    reads raw text needs only the line."""
    return spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file"), F.lit(None).cast("long").alias("line_no"), F.col("value").alias("line")
    )


def read_lines(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Lines from a stored line table (``fmt='parquet'``) or from plain text files
    (``fmt='text'``, one record per line), with columns file, line_no and line."""
    if fmt == "parquet":
        return spark.read.parquet(path)
    if fmt == "text":
        return read_text_lines(spark, path)
    raise ValueError(f"unknown line format {fmt!r}: use 'parquet' or 'text'")


def parse_tweet_lines(lines: DataFrame, keep: tuple[str, ...] = ("file", "line_no")) -> DataFrame:
    """Split feed lines at '|' into ``f1`` … ``f9`` and ``text``; one row per input row."""
    fields = [field("line", "|", i + 1).alias(name) for i, name in enumerate(TWEET_FIELDS)]
    return lines.select(*keep, *fields)


def parse_ad_lines(lines: DataFrame, keep: tuple[str, ...] = ("file", "line_no")) -> DataFrame:
    """Split job-ad export lines at ',' into ``id`` and ``text``; quotes are ordinary."""
    return lines.select(*keep, field("line", ",", 1).alias("id"), field("line", ",", 2).alias("text"))


def word_list(lines: DataFrame) -> DataFrame:
    """A word list as the jobs see it: the first tab field of every line, unnormalized."""
    return lines.select(first_tab_field("line").alias("word"))


def word_lists(good: DataFrame, bad: DataFrame, stop: DataFrame) -> DataFrame:
    """The three lists in one frame, tagged ``list`` = good, bad or stop."""
    return (
        word_list(good).select(F.lit("good").alias("list"), "word")
        .unionByName(word_list(bad).select(F.lit("bad").alias("list"), "word"))
        .unionByName(word_list(stop).select(F.lit("stop").alias("list"), "word"))
    )


def lexicon(good: DataFrame, bad: DataFrame) -> DataFrame:
    """The scored lexicon: every good line scores +1 and every bad line -1, repeats kept."""
    return (
        word_list(good).select("word", F.lit(1).cast("int").alias("score"))
        .unionByName(word_list(bad).select("word", F.lit(-1).cast("int").alias("score")))
    )


def stop_words(lines: DataFrame) -> DataFrame:
    """Stop entries: first tab field of every stop-list line, repeats kept."""
    return word_list(lines)


def dictionary(lines: DataFrame) -> DataFrame:
    """The spelling dictionary as a set of whole-line entries (a blank line is '')."""
    return lines.select(F.col("line").alias("word")).distinct()
