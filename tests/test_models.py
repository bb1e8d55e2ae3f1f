"""Checks for the learned outputs and the stemmer queries, which have no fixed rows."""

from __future__ import annotations

import os

from pyspark.sql import functions as F
from table_checks import data_root

from wordmill.plans import keywords, models
from wordmill.plans.tables import table
from wordmill.sources.lines import lexicon


def _folder(scale: str) -> str:
    return os.path.join(data_root(), scale)


def test_classifier_beats_the_word_list_rule_on_held_out_tweets(spark):
    row = models.held_out_accuracy(spark, _folder("sf0.1")).first()
    assert row.tweets >= 200
    assert row.model_accuracy >= 0.55 and row.model_accuracy >= row.rule_accuracy


def test_predictions_cover_every_distinct_line_with_text(spark):
    folder = _folder("sf0.001")
    pred = models.predict_tweet_sentiment(spark, folder)
    lines = table(spark, folder, "tweet_lines").where(F.split_part("line", F.lit("|"), F.lit(10)) != "")
    assert pred.count() == lines.select("file", "line_no").distinct().count()
    assert {r.predicted for r in pred.select("predicted").distinct().collect()} <= {"positive", "negative", "neutral"}


def test_learned_weights_agree_with_the_lists(spark):
    folder = _folder("sf0.1")
    weights = models.learn_word_polarity(spark, folder)
    assert weights.where(F.col("tweets") < 20).count() == 0
    lists = lexicon(table(spark, folder, "good_words"), table(spark, folder, "bad_words")).where(F.col("word").isNotNull())
    one_list = lists.groupBy("word").agg(F.max(F.col("score") > 0).alias("good"), F.max(F.col("score") < 0).alias("bad")).where(
        F.col("good") != F.col("bad")
    )
    row = weights.join(one_list, "word").agg(
        F.count(F.lit(1)).alias("n"), F.avg(((F.col("weight") > 0) == F.col("good")).cast("double")).alias("agree")
    ).first()
    assert row.n >= 5 and row.agree >= 0.75


def test_topic_mixes(spark):
    out = models.ad_topics(spark, _folder("sf0.001"), k=4).collect()
    ids = [r.id for r in out]
    assert len(ids) == len(set(ids)) and ids
    for r in out:
        assert 0 <= r.topic < 4 and abs(sum(r.mix) - 1.0) < 1e-6 and r.weight == max(r.mix) and r.topic_words


def test_stem_queries_agree(spark):
    folder = _folder("sf0.001")
    vocab = {r.word: r.stem for r in keywords.stem_vocabulary(spark, folder).collect()}
    tokens = keywords.ad_content_tokens(spark, folder)
    stemmed = keywords.stem_ad_tokens(spark, folder)
    assert stemmed.count() == tokens.count()
    assert all(vocab[r.word] == r.stem for r in stemmed.select("word", "stem").distinct().collect())
    families = keywords.stem_families(spark, folder).collect()
    words = [w for r in families for w in r.words]
    assert sorted(words) == sorted(vocab) and all(vocab[w] == r.stem for r in families for w in r.words)
