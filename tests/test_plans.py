"""Physical plans: word lists are broadcast, scans read only the needed columns, and the
nearest-word search keeps its explicit partition count."""

from __future__ import annotations

import os
import re


from table_checks import data_root
from wordmill.plans import keywords, sentiment


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_sentiment_counts_broadcasts_the_lexicon(spark):
    plan = _plan(sentiment.tweet_sentiment_counts(spark, os.path.join(data_root(), "sf0.01")))
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan


def test_feed_scan_reads_only_the_line(spark):
    plan = _plan(sentiment.tweet_sentiment_counts(spark, os.path.join(data_root(), "sf0.01")))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line and "tweet_lines" in line]
    assert scans and all("ReadSchema: struct<line:string>" in s for s in scans)


def test_stop_words_are_broadcast(spark):
    plan = _plan(keywords.ad_content_bags(spark, os.path.join(data_root(), "sf0.01")))
    assert "BroadcastHashJoin" in plan and "LeftAnti" in plan


def test_hot_user_is_pre_aggregated(spark):
    from helpers import line_table, word_table

    from wordmill.plans.sentiment import label_counts_by, tweets
    from wordmill.sources.lines import lexicon

    # Made-up feed: one account writes a third of all lines, always the same text.
    lines = [f"t|hot|u|n||||||good deal {i % 3}" if i % 3 == 0 else f"t|u{i}|u|n||||||bad {i}" for i in range(3000)]
    out = label_counts_by(tweets(line_table(spark, lines).repartition(6)), lexicon(word_table(spark, ["good"]),
                          word_table(spark, ["bad"])), "user_id")
    plan = _plan(out)
    assert "partial_count" in plan
    hot = out.where("user_id = 'hot'").first()
    assert (hot.tweets, hot.positive, hot.negative, hot.neutral) == (1000, 1000, 0, 0)
    assert out.count() == 2001


def test_tweets_and_labels_are_counted_together(spark):
    from helpers import line_table, word_table

    from wordmill.plans.sentiment import label_counts_by, tweets
    from wordmill.sources.lines import lexicon

    # Made-up feed: a repeated line, tweets without a text or a listed word, and lines without a user.
    lines = ["t|a|u|n||||||good", "t|a|u|n||||||good", "t|a|u|n||||||good bad", "t|a|u|n||||||", "t|b|u|n||||||day", "t||u|n||||||good", "", None]
    out = label_counts_by(tweets(line_table(spark, lines)), lexicon(word_table(spark, ["good"]), word_table(spark, ["bad"])), "user_id")
    plan = _plan(out)
    assert {tuple(r) for r in out.collect()} == {("a", 4, 2, 0, 1), ("b", 1, 0, 0, 0)}
    assert len(re.findall(r"hashpartitioning\(user_id#\d+, \d+\)", plan)) == 1 and "LeftOuter" not in plan
    # The user's field is taken from the line once for the count and once for the scores.
    assert len(re.findall(r"stringsplitsql\(line#\d+, \|\), 2,", plan)) == 2
