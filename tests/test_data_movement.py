"""How much the ad jobs move and store: texts are dealt by ad once, and words stay where they are."""

import re

import pytest
from helpers import line_table, word_table, write_tables

from wordmill.plans import models, terms
from wordmill.operators.shared_tables import SharedTables


def stored_plans(monkeypatch) -> dict[str, str]:
    """The plans of all tables that jobs store from now on, by table name."""
    plans, store = {}, SharedTables.store

    def noted(self, name, df):
        plans[name] = df._jdf.queryExecution().executedPlan().toString()
        return store(self, name, df)

    monkeypatch.setattr(SharedTables, "store", noted)
    return plans


def test_polarity_rounds_move_tweets_not_words(spark, scratch_dir, monkeypatch):
    plans = stored_plans(monkeypatch)
    tweets = line_table(spark, ["|||||||||good day sun", "|||||||||bad day", "|||||||||sun rain"])
    write_tables(scratch_dir, tweet_lines=tweets, good_words=word_table(spark, ["good"]), bad_words=word_table(spark, ["bad"]))
    found = {r.word: r.polarity for r in models.propagate_word_polarity(spark, scratch_dir, iterations=2).collect()}
    # day meets good, sun and bad; sun meets good, day and rain; rain meets sun only.
    assert found == pytest.approx({"good": 1.0, "bad": -1.0, "day": 1 / 9, "sun": 1 / 3, "rain": 1 / 3})
    assert not re.search(r"hashpartitioning\(word#", plans["values1"])


def test_topic_rounds_store_no_row_per_ad_and_word(spark, monkeypatch):
    rows, store = {}, SharedTables.store

    def noted(self, name, df):
        stored = store(self, name, df)
        rows[name] = stored.count()
        return stored

    monkeypatch.setattr(SharedTables, "store", noted)
    counts = spark.createDataFrame([(f"a{i}", f"w{k}", 1 + (i + k) % 3) for i in range(6) for k in range(7)], "id string, word string, n long")
    mixes, shares = models.topic_shares(counts, topics=2, rounds=2)
    assert mixes.count() == 6 and shares.count() == 7
    assert max(n for name, n in rows.items() if name != "counts") <= 6 + 7


def test_phrases_are_counted_where_their_ads_are(spark, scratch_dir, monkeypatch):
    plans = stored_plans(monkeypatch)
    ads = line_table(spark, [f"a{k},garden tools and garden tools shop" for k in range(4)] + [",garden tools"])
    write_tables(scratch_dir, ad_lines=ads, stop_words=word_table(spark, ["and"]))
    found = terms.multi_word_terms(spark.read.parquet(f"{scratch_dir}/ad_lines.parquet"), spark.read.parquet(f"{scratch_dir}/stop_words.parquet"))
    assert found.count() == 0  # too common in so few words
    for name in ("words1", "words2"):
        assert not re.search(r"hashpartitioning\([^()]*\bid#", plans[name])


def test_each_phrase_length_reads_the_ads_once(spark, monkeypatch):
    # Made-up ads: the first repeats its words, and the last has no id.
    words = [("a", "one two three four five".split() * 2), ("b", ["one", "two", "three", "four", None, "five"]), (None, ["one", "two"])]
    tables = SharedTables(spark)
    ads = tables.store("ads", spark.createDataFrame([((k, None if k else 1), w) for k, w in words], "id struct<id string, row long>, words array<string>"))
    plans = stored_plans(monkeypatch)
    found = {r.phrase: (r.words, r.n, r.ads) for r in terms.frequent_phrases(ads, tables, 1).collect()}
    assert found["one"] == (1, 4, 2) and found["one two"] == (2, 4, 2) and found["four"] == (1, 3, 2)
    assert found["one two three four"] == (4, 3, 2) and found["one two three four five"] == (5, 2, 1)
    assert "four five" in found and found["five one"] == (2, 1, 1) and len(found) == 5 * 5
    for name in ("words1", "words2"):
        assert len(re.findall(r"FileScan parquet \[[^]]*\bwords#", plans[name])) == 1
    # The longest phrases go on from what the next shorter ones left.
    assert plans["words5"].count("LeftSemi") == 2
