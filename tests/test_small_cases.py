"""Single queries on tables of a few made-up rows, with results worked out by hand."""

import math

import pytest
from helpers import line_table, word_table, write_tables

from wordmill.plans import feed_quality, keywords, models, sentiment
from wordmill.sources.lines import parse_ad_lines, stop_words


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def tweet(text, user="1"):
    return f"Wed Mar 04 08:05:22 -0500 2026|{user}|h|n||||||{text}"


@pytest.fixture
def ads(spark, scratch_dir):
    lines = ["k1,The red fox the", "k2,red red fox", "k3,blue", "k2,blue", ",red"]
    return write_tables(scratch_dir, ad_lines=line_table(spark, lines, "ads/1"), stop_words=word_table(spark, ["the", "the"]))


def test_stop_words_are_marked_once_per_entry(spark, ads):
    got = rows(keywords.ad_tokens_marked(spark, ads).where("id = 'k1'"))
    assert got == [("k1", "fox", None), ("k1", "red", None)] + [("k1", "the", "the")] * 4
    tokens = keywords.ad_token_rows(parse_ad_lines(spark.read.parquet(f"{ads}/ad_lines.parquet")))
    stop = stop_words(spark.read.parquet(f"{ads}/stop_words.parquet"))
    kept = keywords.filter_unmatched(keywords.mark_stop_words(tokens, stop))
    assert kept.where("id = 'k1'").count() == 2
    assert sorted(map(str, kept.collect())) == sorted(map(str, keywords.remove_stop_words(tokens, stop).select(kept.columns).collect()))


def test_content_bag_job_writes_lines(spark, ads, scratch_dir):
    keywords.run_content_bag_job(spark, f"{ads}/ad_lines.parquet", f"{ads}/stop_words.parquet", f"{scratch_dir}/out")
    lines = sorted(r.value for r in spark.read.text(f"{scratch_dir}/out").collect())
    assert lines == ["\t{(red)}", "k1\t{(fox),(red)}", "k2\t{(blue),(fox),(red),(red)}", "k3\t{(blue)}"]


def test_hashtags_repeats_and_conflicts(spark, scratch_dir):
    lines = [tweet("good #Sale #sale"), tweet("bad #sale #x"), tweet("good #Sale #sale", "2"), tweet("#x")]
    feed = line_table(spark, lines)
    write_tables(scratch_dir, tweet_lines=feed.union(feed.limit(1)), good_words=word_table(spark, ["good", "odd", "odd"]), bad_words=word_table(spark, ["bad", "odd"]), stop_words=word_table(spark, ["the"]))
    repeated = {r.text: (r.tweets, r.users) for r in feed_quality.repeated_tweet_texts(spark, scratch_dir).collect()}
    assert repeated == {"good #Sale #sale": (2, 2)}
    tags = {r.tag: (r.tweets, r.positive, r.negative) for r in sentiment.sentiment_by_hashtag(spark, scratch_dir).collect()}
    assert set(tags.values()) == {(4, 3, 1), (2, 0, 1)}
    assert [r.word for r in sentiment.lexicon_conflicts(spark, scratch_dir).collect()] == ["odd"]


def test_rule_against_ratings(spark, scratch_dir):
    ratings = [(1, "positive"), (1, "positive"), (1, "negative"), (2, "neutral"), (3, None), (4, "positive"), (4, "negative")]
    write_tables(
        scratch_dir,
        tweet_lines=line_table(spark, [tweet("good"), tweet("bad"), tweet("good"), tweet("good")]),
        tweet_ratings=spark.createDataFrame([("f.txt", n, label) for n, label in ratings], "file string, line_no long, label string"),
        good_words=word_table(spark, ["good"]),
        bad_words=word_table(spark, ["bad"]),
    )
    assert rows(models.lexicon_vs_ratings(spark, scratch_dir)) == [("neutral", "negative", 1), ("positive", "positive", 1)]
