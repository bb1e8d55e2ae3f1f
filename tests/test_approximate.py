"""Approximate queries stay within their stated error bounds of the exact answers."""

from __future__ import annotations

import math
import os

from pyspark.sql import functions as F
from table_checks import data_root

from wordmill.plans import approximate, keywords, sentiment


def _folder():
    return os.path.join(data_root(), "sf0.01")


def test_distinct_words_within_two_percent(spark):
    exact = sentiment.tweet_word_frequencies(spark, _folder()).count()
    est = approximate.approx_distinct_tweet_words(spark, _folder()).first().words
    assert abs(est - exact) <= 0.02 * exact


def test_top_words_bounds(spark):
    freq = {r.word: r.occurrences for r in sentiment.tweet_word_frequencies(spark, _folder()).collect()}
    total = sum(freq.values())
    c100 = sorted(freq.values(), reverse=True)[99]
    got = approximate.approx_top_tweet_words(spark, _folder(), tracked=4000).collect()
    assert len(got) == 100
    out = {r.word: r.occurrences for r in got}
    for w, est in out.items():
        assert abs(est - freq[w]) <= 0.001 * total
        assert freq[w] >= c100 - 0.002 * total
    for w, c in freq.items():
        if c > c100 + 0.002 * total:
            assert w in out


def test_length_quantiles_rank_error(spark):
    from wordmill.functions.text import tokens

    lines = spark.read.parquet(os.path.join(_folder(), "tweet_lines.parquet"))
    lengths = sorted(
        r.n for r in sentiment.tweets(lines).where(F.col("text").isNotNull()).select(F.size(tokens("text")).alias("n")).collect()
    )
    n = len(lengths)
    got = approximate.approx_tweet_length_quantiles(spark, _folder()).first()
    for q, v in ((0.5, got.p50), (0.9, got.p90), (0.99, got.p99)):
        ranks = [i + 1 for i, x in enumerate(lengths) if x == v]
        assert ranks and min(abs(r - q * n) for r in ranks) <= 0.01 * n


def test_sampled_counts_within_bound(spark):
    exact = {r.sentiment: r.n for r in sentiment.tweet_sentiment_counts(spark, _folder()).collect()}
    est = {r.sentiment: r.n_est for r in approximate.estimated_sentiment_counts(spark, _folder()).collect()}
    for label, n in exact.items():
        assert abs(est.get(label, 0) - n) <= 4 * math.sqrt(100 * n) + 100


def test_distinct_users_within_two_percent(spark):
    est = {r.sentiment: r.users for r in approximate.approx_distinct_users_by_sentiment(spark, _folder()).collect()}
    lines = spark.read.parquet(os.path.join(_folder(), "tweet_lines.parquet"))
    good = spark.read.parquet(os.path.join(_folder(), "good_words.parquet"))
    bad = spark.read.parquet(os.path.join(_folder(), "bad_words.parquet"))
    from wordmill.sources.lines import lexicon

    scored = sentiment.scored_tweets(sentiment.tweets(lines), lexicon(good, bad), ["user_id"])
    exact = {r.sentiment: r.users for r in scored.groupBy("sentiment").agg(F.count_distinct("user_id").alias("users")).collect()}
    assert set(est) == set(exact)
    for k, v in exact.items():
        assert abs(est[k] - v) <= 0.02 * v


def test_approximate_nearest_within_tolerance(spark):
    folder = os.path.join(data_root(), "sf0.001")
    exact = {r.word: r.distance for r in keywords.nearest_dictionary_word(spark, folder).collect()}
    approx = keywords.approx_nearest_dictionary_word(spark, folder).collect()
    assert {r.word for r in approx} == set(exact)
    assert all(r.distance <= exact[r.word] + 1 for r in approx)
