"""Hand-traced cases: small inputs whose results were worked out by following the rules."""

from __future__ import annotations

import pytest
from helpers import line_table, word_table, write_tables
from pyspark.sql import functions as F

from wordmill.functions.stemming import stem_words
from wordmill.functions.text import is_number
from wordmill.plans import keywords, sentiment

# Made-up feed lines for the test: ten '|'-separated fields, one continuation line (the
# 8th) and one text holding a '|'.
TWEETS = [
    "t|1|u|n||||||Superb!!good",
    "t|2|u|n||||||good bad",
    "t|3|u|n||||||bad bad good",
    "t|4|u|n||||||top-notch",
    "t|5|u|n||||||good-ish A+",
    "t|6|u|n||||||odd",
    "t|7|u|n||||||not good's",
    "awful",
    "t|9|u|n||||||awful|good good",
]
GOOD = ["good", "superb", "top-notch", "odd", "a+"]
BAD = ["bad", "awful", "odd"]

# Made-up export lines: a shared id, a contraction, a prefix, a number, a comma inside a
# quoted text, a line with the id alone.
ADS = [
    'k1,"The Gardens and the garden ENGINES"',
    "k2,Don't microsoft cots - 1999-12-31",
    "k3,the a and",
    'k4,"tables, cut here"',
    "k5",
    "k1,12k",
]
STOP = ["the", "a", "and", "don't"]
DICTIONARY = ["cat", "cut", "engine", "garden", "soft", "table"]


def test_sentiment_counts(spark):
    counts = sentiment.sentiment_counts(line_table(spark, TWEETS), word_table(spark, GOOD), word_table(spark, BAD))
    assert {r.sentiment: r.n for r in counts.collect()} == {"Positive": 3, "Negative": 2}


def test_tweet_scores(spark, scratch_dir):
    folder = write_tables(scratch_dir, tweet_lines=line_table(spark, TWEETS), good_words=word_table(spark, GOOD),
                          bad_words=word_table(spark, BAD))
    scores = {r.line_no: r.score for r in sentiment.tweet_scores(spark, folder).collect()}
    assert scores == {1: 2, 2: 0, 3: -1, 4: 1, 6: 0, 7: 1, 9: -1}


def test_swapping_lists_swaps_labels(spark):
    lines, good, bad = line_table(spark, TWEETS), word_table(spark, GOOD), word_table(spark, BAD)
    straight = {r.sentiment: r.n for r in sentiment.sentiment_counts(lines, good, bad).collect()}
    swapped = {r.sentiment: r.n for r in sentiment.sentiment_counts(lines, bad, good).collect()}
    assert swapped == {"Positive": straight["Negative"], "Negative": straight["Positive"]}


def _bags(spark, every_ad=False):
    out = keywords.keyword_bags(line_table(spark, ADS), word_table(spark, STOP), word_table(spark, DICTIONARY), every_ad)
    return {r.id: r.words for r in out.collect()}


def test_keyword_bags(spark):
    assert _bags(spark) == {
        "k1": ["cat", "engine", "garden", "garden"],
        "k2": ["", "19991231", "cat", "soft"],
        "k4": ["table"],
    }


def test_keyword_bags_every_ad(spark):
    got = _bags(spark, every_ad=True)
    assert got["k3"] == [] and got["k5"] == [] and got["k4"] == ["table"] and len(got) == 5


def test_keyword_bag_lines(spark, scratch_dir):
    folder = write_tables(scratch_dir, ad_lines=line_table(spark, ADS), stop_words=word_table(spark, STOP))
    lines = {r.line for r in keywords.keyword_bag_lines(spark, folder).collect()}
    assert "k4\t{(tables)}" in lines
    assert "k2\t{(-),(1999-12-31),(cots),(microsoft)}" in lines


def test_keyword_job_writes_bags(spark, scratch_dir):
    write_tables(scratch_dir, ads=line_table(spark, ADS), stop=word_table(spark, STOP), dict=word_table(spark, DICTIONARY))
    out = f"{scratch_dir}/out"
    keywords.run_keyword_job(spark, f"{scratch_dir}/ads.parquet", f"{scratch_dir}/stop.parquet",
                             f"{scratch_dir}/dict.parquet", out)
    written = {r.value for r in spark.read.text(out).collect()}
    assert written == {"k1\t{(cat),(engine),(garden),(garden)}", "k2\t{(),(19991231),(cat),(soft)}", "k4\t{(table)}"}


STEMS = {
    "as": "as", "-": "", "Full-Time": "fulltim", "1999-12-31": "19991231",
    "microsoft": "soft", "million": "on", "micro": "", "micros": "",
    "caresses": "caress", "ponies": "poni", "ies": "ie",
    "feed": "feed", "agreed": "agre", "hopping": "hop", "filing": "file", "falling": "fall", "freeing": "fre",
    "ating": "at", "day": "dai", "sky": "sky", "badly": "badli",
    "relational": "relat", "organisation": "organ", "hopefulness": "hope", "business": "busi",
    "statement": "statem", "selection": "selec", "position": "position",
    "controlling": "control", "manage": "manag", "yoke": "yok",
}


def test_stems(spark):
    df = spark.createDataFrame([(w,) for w in STEMS], "word string")
    got = {r.word: r.stem for r in stem_words(df).collect()}
    assert got == STEMS


def test_stem_keeps_null_and_empty(spark):
    df = spark.createDataFrame([(None,), ("",)], "word string")
    assert sorted(stem_words(df).collect(), key=lambda r: r.word or "") == sorted(
        [(None, None), ("", "")], key=lambda r: r[0] or "")


@pytest.mark.parametrize("word,number", [
    ("06", True), ("1e5", True), ("3d", True), ("5f", True), ("0x1p3", True), ("-12", True),
    ("401k", False), ("0x1f", False), ("nan", False), ("inf", False), ("infinity", False), ("", False),
])
def test_numbers(spark, word, number):
    row = spark.createDataFrame([(word,)], "w string").select(is_number("w").alias("n")).first()
    assert row.n is number


def test_parse_tweet_lines_ragged(spark, scratch_dir):
    lines = ["a|b|c|d|e|f|g|h|i|text|more", "", "no pipes", "x|y", " a |b|c|d|e|f|g|h|i| spaced \r"]
    folder = write_tables(scratch_dir, tweet_lines=line_table(spark, lines))
    rows = {r.line_no: r for r in sentiment.parse_tweet_lines_query(spark, folder).collect()}
    assert rows[1].text == "text" and rows[1].f9 == "i"
    assert all(rows[2][c] is None for c in ("f1", "f2", "text"))
    assert rows[3].f1 == "no pipes" and rows[3].f2 is None
    assert rows[4].f2 == "y" and rows[4].text is None
    assert rows[5].f1 == " a " and rows[5].text == " spaced \r"


def test_feed_time_parsing(spark):
    from wordmill.functions.text import parse_feed_time

    values = ["Wed Mar 04 13:05:22 -0500 2026", "Mon Mar 04 13:05:22 -0500 2026", " Wed Mar 04 13:05:22 -0500 2026",
              "Wed Mar 04 13:05:22 -0500 20", "", None]
    df = spark.createDataFrame([(v,) for v in values], "v string").select(parse_feed_time("v").alias("t"))
    got = [r.t for r in df.collect()]
    assert str(got[0]) == "2026-03-04 18:05:22"
    assert got[1:] == [None] * 5


def test_number_tweet_lines_dense_and_split_independent(spark, scratch_dir):
    lines = [(f"feed/{i % 7}.psv", i, f"a|b|c|d|e|f|g|h|i|t{i}") for i in range(1, 301)]
    lines += lines[:20]  # a twice-landed part
    df = spark.createDataFrame(lines, "file string, line_no bigint, line string")
    a = write_tables(f"{scratch_dir}/a", tweet_lines=df.repartition(7))
    b = write_tables(f"{scratch_dir}/b", tweet_lines=df.coalesce(1))
    got_a = sentiment.number_tweet_lines(spark, a).collect()
    got_b = sentiment.number_tweet_lines(spark, b).collect()
    assert sorted(r.id for r in got_a) == list(range(1, len(lines) + 1))
    order = sorted(set((f, n) for f, n, _ in lines))
    key_a = {(r.file, r.line_no): set() for r in got_a}
    for r in got_a:
        key_a[(r.file, r.line_no)].add(r.id)
    expected, next_id = {}, 1
    for k in order:
        copies = sum(1 for f, n, _ in lines if (f, n) == k)
        expected[k] = set(range(next_id, next_id + copies))
        next_id += copies
    assert key_a == expected
    assert sorted((r.id, r.file, r.line_no) for r in got_b) == sorted((r.id, r.file, r.line_no) for r in got_a)


def test_column_helpers_compose_to_tokens(spark):
    from wordmill.functions.text import fold_case, scrub_text, strip_symbols, tokenize, tokens, trim_text

    # Made-up text with punctuation, an apostrophe, a hyphen and a non-ASCII letter.
    df = spark.createDataFrame([("  Wow!!ok  won't little-known café 3.5 İx ",)], "t string")
    row = df.select(
        tokenize(trim_text(fold_case(scrub_text("t")))).alias("a"),
        tokens("t").alias("b"),
        tokenize(trim_text(fold_case(scrub_text("t", keep_apostrophes=True)))).alias("c"),
        strip_symbols(F.lit("Full-Time's")).alias("d"),
    ).first()
    assert row.a == row.b == ["wow", "ok", "won", "t", "little-known", "caf", "3", "5", "x"]
    assert "won't" in row.c
    assert row.d == "FullTimes"
