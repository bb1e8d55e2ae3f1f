"""Lexicon operators: match tokens against scored word lists and score documents.

Word lists are small, fixed-size inputs. They are joined without a broadcast hint: the
planner broadcasts them when its size estimate is under
``spark.sql.autoBroadcastJoinThreshold`` and falls back to a shuffle join otherwise, and
adaptive execution re-checks the real size at run time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def lexicon_net(lexicon: DataFrame) -> DataFrame:
    """One row per distinct lexicon word: ``net`` (sum of its entry scores) and ``entries``.

    A word on both lists keeps a row with net 0: it still makes a document "scored".
    """
    return (
        lexicon.where(F.col("word").isNotNull())
        .groupBy("word")
        .agg(F.sum("score").cast("long").alias("net"), F.count(F.lit(1)).alias("entries"))
    )


def match_lexicon(tokens: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Inner join of token occurrences with lexicon entries: one row per (occurrence, entry).

    A word listed twice yields two rows; tokens with no equal entry yield none.
    """
    return tokens.join(lexicon.where(F.col("word").isNotNull()), "word", "inner")


def score_documents(tokens: DataFrame, lexicon: DataFrame, keys: list[str]) -> DataFrame:
    """Per document (``keys``), the sum over its tokens of the scores of equal entries.

    Documents without a matching token get no row. Tokens of one document come from a
    single input row, so the partial aggregation before the shuffle already reduces them
    to one row per document and partition; only matched tokens reach it.
    """
    matched = tokens.join(lexicon_net(lexicon).select("word", "net"), "word", "inner")
    return matched.groupBy(*keys).agg(F.sum("net").cast("long").alias("score"))
