"""Approximate answers over the tweet feed: sketches and samples whose size does not grow
with the data, with error bounds stated per query."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordmill.functions.text import tokens
from wordmill.plans.sentiment import count_labels, scored_tweets, tweets
from wordmill.plans.tables import table
from wordmill.sources.lines import lexicon

# Sketches of 2 ** 16 registers have a relative standard deviation of 0.4 %, which keeps the
# estimates within 2 % of the exact count with a wide margin.
SKETCH_SIZE = 16
# Counters of the frequent-items sketch. Its error is at most 3.5 occurrences in every
# TRACKED_WORDS tokens, well inside 0.001 of all tokens, at any size of the feed.
TRACKED_WORDS = 20_000


def approx_distinct_tweet_words(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated number of distinct tweet tokens (HyperLogLog)."""
    toks = tweets(table(spark, folder, "tweet_lines")).select(F.explode(tokens("text")).alias("word"))
    return toks.agg(F.hll_sketch_estimate(F.hll_sketch_agg("word", SKETCH_SIZE)).cast("double").alias("words"))


def approx_top_tweet_words(spark: SparkSession, folder: str, k: int = 100, tracked: int = TRACKED_WORDS) -> DataFrame:
    """Estimated ``k`` most frequent tweet words and their counts.

    One scan fills a frequent-items sketch per task, and only the sketches are merged, so
    no word is ever shuffled.
    """
    toks = tweets(table(spark, folder, "tweet_lines")).select(F.explode(tokens("text")).alias("word"))
    top = toks.agg(F.expr(f"approx_top_k(word, {k}, {tracked})").alias("top"))
    return top.select(F.explode("top").alias("t")).select(F.col("t.item").alias("word"), F.col("t.count").cast("double").alias("occurrences"))


def approx_distinct_users_by_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Per label, the estimated number of distinct users who wrote scored tweets."""
    tw = tweets(table(spark, folder, "tweet_lines"))
    lex = lexicon(table(spark, folder, "good_words"), table(spark, folder, "bad_words"))
    scored = scored_tweets(tw, lex, ["user_id"])
    return scored.groupBy("sentiment").agg(F.hll_sketch_estimate(F.hll_sketch_agg("user_id", SKETCH_SIZE)).cast("double").alias("users"))


def approx_tweet_length_quantiles(spark: SparkSession, folder: str, accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile of tweet length in tokens (rank error 1/accuracy)."""
    lengths = tweets(table(spark, folder, "tweet_lines")).where(F.col("text").isNotNull()).select(
        F.size(tokens("text")).alias("n")
    )
    q = F.percentile_approx("n", [0.5, 0.9, 0.99], accuracy)
    return lengths.agg(q.alias("q")).select(
        F.col("q")[0].cast("long").alias("p50"), F.col("q")[1].cast("long").alias("p90"), F.col("q")[2].cast("long").alias("p99")
    )


def estimated_sentiment_counts(spark: SparkSession, folder: str, fraction: float = 0.01, seed: int = 29) -> DataFrame:
    """Positive and negative counts estimated from a Bernoulli sample of feed lines.

    Sampling happens right after the scan, so tokenizing, the lexicon join and the
    aggregations only see the sample.
    """
    lines = table(spark, folder, "tweet_lines").sample(withReplacement=False, fraction=fraction, seed=seed)
    lex = lexicon(table(spark, folder, "good_words"), table(spark, folder, "bad_words"))
    counts = count_labels(scored_tweets(tweets(lines), lex, []))
    return counts.select("sentiment", F.round(F.col("n") / F.lit(fraction)).cast("long").alias("n_est"))


__all__ = [
    "approx_distinct_tweet_words",
    "approx_top_tweet_words",
    "approx_distinct_users_by_sentiment",
    "approx_tweet_length_quantiles",
    "estimated_sentiment_counts",
]
