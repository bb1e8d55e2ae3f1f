"""Learning from human ratings and from co-occurrence: the lexicon rule against ratings,
a trained tweet classifier, learned word weights, polarity propagation and ad topics."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wordmill.functions.text import field, tokens
from wordmill.operators.lexicon import lexicon_net
from wordmill.operators.shared_tables import SharedTables
from wordmill.plans.keywords import keyword_bags, per_word
from wordmill.plans.tables import table
from wordmill.sources.lines import lexicon

# ---------------------------------------------------------------------------------------
# Rated tweets and the lexicon rule


def consensus_labels(ratings: DataFrame) -> DataFrame:
    """Per rated tweet (file, line_no): its most frequent non-NULL label; ties are left out."""
    counts = ratings.where(F.col("label").isNotNull()).groupBy("file", "line_no", "label").agg(F.count(F.lit(1)).alias("c"))
    w = Window.partitionBy("file", "line_no").orderBy(F.col("c").desc())
    top = counts.withColumn("_rk", F.rank().over(w)).where(F.col("_rk") == 1)
    return top.groupBy("file", "line_no").agg(F.count(F.lit(1)).alias("_n"), F.any_value("label").alias("label")).where(
        F.col("_n") == 1
    ).select("file", "line_no", "label")


def distinct_tweets(lines: DataFrame, keys: DataFrame | None = None) -> DataFrame:
    """One row per distinct (file, line_no) with its text; copies of a line count once.

    With ``keys``, only those lines are kept, by a semi-join before the deduplication,
    so only the selected lines are shuffled.
    """
    texts = lines.select("file", "line_no", field("line", "|", 10).alias("text"))
    if keys is not None:
        texts = texts.join(keys.select("file", "line_no"), ["file", "line_no"], "left_semi")
    return texts.groupBy("file", "line_no").agg(F.any_value("text").alias("text"))


def lexicon_features(docs: DataFrame, lex: DataFrame) -> DataFrame:
    """Add ``score`` (0 when unmatched), ``good``, ``bad`` (matching entries) and ``matched``."""
    toks = docs.select("file", "line_no", F.explode(tokens("text")).alias("word"))
    agg = toks.join(_word_entries(lex), "word").groupBy("file", "line_no").agg(
        F.sum("net").alias("score"), F.sum("g").alias("good"), F.sum("b").alias("bad")
    )
    out = docs.join(agg, ["file", "line_no"], "left")
    return out.select(
        *docs.columns,
        F.coalesce("score", F.lit(0)).cast("double").alias("score"),
        F.coalesce("good", F.lit(0)).cast("double").alias("good"),
        F.coalesce("bad", F.lit(0)).cast("double").alias("bad"),
        F.col("score").isNotNull().cast("double").alias("matched"),
    )


def rule_label(score: str = "score") -> F.Column:
    return F.when(F.col(score) > 0, "positive").when(F.col(score) < 0, "negative").otherwise("neutral")


def rated_with_rule(spark: SparkSession, folder: str) -> DataFrame:
    """Rated tweets with their text, consensus label and the lexicon rule's label."""
    rated = consensus_labels(table(spark, folder, "tweet_ratings"))
    docs = distinct_tweets(table(spark, folder, "tweet_lines"), rated).join(rated, ["file", "line_no"])
    lex = lexicon(table(spark, folder, "good_words"), table(spark, folder, "bad_words"))
    return lexicon_features(docs, lex).withColumn("predicted", rule_label())


def lexicon_vs_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Confusion table of human consensus labels against the word-list rule."""
    return rated_with_rule(spark, folder).groupBy(F.col("label").alias("rated"), "predicted").agg(
        F.count(F.lit(1)).alias("tweets")
    )


# ---------------------------------------------------------------------------------------
# Trained classifier


# Features of a tweet: its lexicon score, matching good and bad entries, whether anything
# matched, and the sign of the score. Hashed word counts were tried and overfit: ratings
# are noisy and a few thousand rated tweets cannot carry per-word weights.
FEATURES = ["score", "good", "bad", "matched", "is_positive", "is_negative"]


def _classifier() -> Pipeline:
    return Pipeline(stages=[
        StringIndexer(inputCol="label", outputCol="y", stringOrderType="alphabetAsc"),
        VectorAssembler(inputCols=FEATURES, outputCol="features"),
        LogisticRegression(labelCol="y", featuresCol="features", family="multinomial", maxIter=200),
    ])


def _with_words(df: DataFrame) -> DataFrame:
    return df.withColumn("is_positive", (F.col("score") > 0).cast("double")).withColumn(
        "is_negative", (F.col("score") < 0).cast("double")
    )


def train_sentiment_model(spark: SparkSession, folder: str):
    """Fit the classifier on rated tweets with an even line number; returns the model and
    the rated tweets (with features) for evaluation."""
    rated = _with_words(rated_with_rule(spark, folder))
    model = _classifier().fit(rated.where(F.col("line_no") % 2 == 0))
    return model, rated


def _label_of_prediction(model) -> F.Column:
    labels = model.stages[0].labels
    return F.element_at(F.array(*[F.lit(x) for x in labels]), F.col("prediction").cast("int") + 1)


def held_out_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Accuracy of the trained classifier and of the word-list rule on rated tweets with
    an odd line number (never used in training)."""
    model, rated = train_sentiment_model(spark, folder)
    test = model.transform(rated.where(F.col("line_no") % 2 == 1)).withColumn("model_label", _label_of_prediction(model))
    return test.agg(
        F.count(F.lit(1)).alias("tweets"),
        F.avg((F.col("model_label") == F.col("label")).cast("double")).alias("model_accuracy"),
        F.avg((F.col("predicted") == F.col("label")).cast("double")).alias("rule_accuracy"),
    )


def predict_tweet_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Label every distinct feed line with a text as positive, negative or neutral, using
    a classifier trained on rated tweets with an even line number."""
    model, _ = train_sentiment_model(spark, folder)
    lex = lexicon(table(spark, folder, "good_words"), table(spark, folder, "bad_words"))
    feats = _with_words(_features_of_lines(table(spark, folder, "tweet_lines"), lex))
    return model.transform(feats).select("file", "line_no", _label_of_prediction(model).alias("predicted"))


def _word_entries(lex: DataFrame) -> DataFrame:
    """Per lexicon word: net score and numbers of good and bad entries."""
    return lexicon_net(lex).select("word", "net").join(
        lex.where(F.col("word").isNotNull()).groupBy("word").agg(
            F.count_if(F.col("score") > 0).alias("g"), F.count_if(F.col("score") < 0).alias("b")
        ),
        "word",
    )


def _features_of_lines(lines: DataFrame, lex: DataFrame) -> DataFrame:
    """The ``lexicon_features`` of every distinct feed line with a text, from one scan.

    Copies of a line are identical, so its sums are divided by the number of its rows
    instead of removing copies from the feed first.
    """
    texts = lines.select("file", "line_no", field("line", "|", 10).alias("text")).where(F.col("text").isNotNull())
    words = texts.select("file", "line_no", F.posexplode_outer(tokens("text")).alias("pos", "word"))
    per_line = words.join(_word_entries(lex), "word", "left").groupBy("file", "line_no").agg(
        F.count_if(F.coalesce("pos", F.lit(0)) == 0).alias("rows"),
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("net", "g", "b")],
        F.count("net").alias("hits"),
    )
    return per_line.select(
        "file",
        "line_no",
        *[(F.col(c) / F.col("rows")).alias(name) for c, name in (("net", "score"), ("g", "good"), ("b", "bad"))],
        (F.col("hits") > 0).cast("double").alias("matched"),
    )


# ---------------------------------------------------------------------------------------
# Word weights and polarity propagation


def learn_word_polarity(spark: SparkSession, folder: str, min_tweets: int = 20, smoothing: float = 1.0) -> DataFrame:
    """A learned sentiment weight per word found in at least ``min_tweets`` rated tweets
    labelled positive or negative: the smoothed log-odds of the word appearing in a
    positive rather than a negative tweet, relative to the base rate (a naive Bayes
    weight)."""
    rated = consensus_labels(table(spark, folder, "tweet_ratings")).where(F.col("label").isin("positive", "negative"))
    docs = distinct_tweets(table(spark, folder, "tweet_lines"), rated).join(rated, ["file", "line_no"])
    words = docs.select("label", F.explode(F.array_distinct(tokens("text"))).alias("word"))
    per_word = words.groupBy("word").agg(
        F.count_if(F.col("label") == "positive").alias("pos"), F.count_if(F.col("label") == "negative").alias("neg")
    )
    totals = docs.agg(
        F.count_if(F.col("label") == "positive").alias("P"), F.count_if(F.col("label") == "negative").alias("N")
    )
    a = F.lit(smoothing)
    p_total, n_total = totals.select("P").scalar(), totals.select("N").scalar()
    weight = F.ln((F.col("pos") + a) / (p_total + 2 * a)) - F.ln((F.col("neg") + a) / (n_total + 2 * a))
    return per_word.select("word", (F.col("pos") + F.col("neg")).alias("tweets"), weight.alias("weight")).where(
        F.col("tweets") >= min_tweets
    )


def propagate_word_polarity(spark: SparkSession, folder: str, iterations: int = 10) -> DataFrame:
    """Spread lexicon polarity to unlisted words over ``iterations`` fixed rounds.

    With c(w, u) the tweets holding two distinct words w and u, a non-seed word takes
    p_k(w) = Σ_u c(w,u)·p_(k-1)(u) / Σ_u c(w,u). The sums are rewritten over tweets,
    Σ_u c(w,u)·p(u) = Σ_(t∋w) (S_t − p(w)) with S_t the sum of p over t's distinct words,
    and Σ_u c(w,u) = Σ_(t∋w) (|t| − 1), so each round is two aggregations over the
    (tweet, word) incidence and no word pairs are ever formed.

    Tweets with equal word sets are one row with a weight and the numbers of their words. A
    round lays the words out where the rows are, meets them with the per-word values and sums
    them per set; the sums then join the rows, not their words, which are laid out again and
    summed per word. Both sums start inside the tasks, so a round moves every tweet once and no
    task needs all rows of a frequent word. Every round's values are stored, which keeps the
    plan of the next one short.
    """
    tables = SharedTables(spark)
    sets = table(spark, folder, "tweet_lines").select(
        F.sort_array(F.array_distinct(tokens(field("line", "|", 10)))).alias("words")
    ).where(F.size("words") >= 2).groupBy("words").agg(F.count(F.lit(1)).alias("times"))
    # The ids are stored with the rows, so they never change between rounds.
    sets = tables.store("word_sets", sets.select(F.monotonically_increasing_id().alias("t"), "times", "words"))
    lists = lexicon(table(spark, folder, "good_words"), table(spark, folder, "bad_words"))
    seeds = lexicon_net(lists).where(F.col("net") != 0).select("word", F.signum("net").cast("double").alias("p0"))
    incidence = sets.select("times", (F.size("words") - 1).alias("others"), F.explode("words").alias("word"))
    links = incidence.groupBy("word").agg(F.sum(F.col("times") * F.col("others")).alias("links"), F.sum("times").alias("tweets"))
    words = tables.store("words", links.join(seeds, "word", "left").withColumn("no", F.monotonically_increasing_id()))
    sets = tables.store("sets", _numbered_words(sets.select("t", "times", F.explode("words").alias("word")), words, "t", "times"))
    values = words.select("no", "links", "tweets", "p0", F.coalesce("p0", F.lit(0.0)).alias("p"))
    for k in range(iterations):
        known = per_word(values.where("p <> 0").select("no", "p"))
        sums = sets.select("t", F.explode("nos").alias("no")).join(known, "no").groupBy("t").agg(F.sum("p").alias("s"))
        spread = sets.join(sums, "t").select((F.col("times") * F.col("s")).alias("s"), F.explode("nos").alias("no")).groupBy("no").agg(F.sum("s").alias("s"))
        learnt = (F.coalesce("s", F.lit(0.0)) - F.col("tweets") * F.col("p")) / F.col("links")
        values = tables.store(f"values{k}", values.join(spread, "no", "left").select("no", "links", "tweets", "p0", F.coalesce("p0", learnt).alias("p")))
    return values.join(words.select("no", "word"), "no").select("word", F.col("p0").isNotNull().alias("seed"), F.col("p").alias("polarity"))


def _numbered_words(rows: DataFrame, words: DataFrame, *keys: str, carry: tuple[str, ...] = ()) -> DataFrame:
    """One row per ``keys`` of (keys, word) rows, with the numbers ``nos`` that ``words`` gives its
    words, and the ``carry`` columns as lists in the same order."""
    lists = F.collect_list(F.struct("no", *carry)).alias("_row")
    held = rows.join(per_word(words.select("word", "no")), "word").groupBy(*keys).agg(lists)
    return held.select(*keys, F.col("_row.no").alias("nos"), *[F.col(f"_row.{c}").alias(f"{c}s") for c in carry])


# ---------------------------------------------------------------------------------------
# Topics of job ads


def topic_shares(counts: DataFrame, topics: int, rounds: int, seed: int = 7) -> tuple[DataFrame, DataFrame]:
    """Probabilistic topics of (id, word, n) counts by expectation-maximization.

    Returns (id, mix) and (word, share): the topic mix of every id, and each topic's
    probability of every word. Both are tables that grow with the data, so every word takes
    part, however rare or common, and no vocabulary is held in one place. Starting shares
    come from hashes of the words.

    An id is one row with the numbers and counts of its words. A round joins these rows with
    the mixes and lays the words out only where they are weighed and summed, per id and per
    word at once, so what it moves and stores is sums and compact rows.
    """
    tables = SharedTables(counts.sparkSession)
    counts = tables.store("counts", counts)
    each = range(topics)
    vector = lambda name: F.array(*[F.col(f"{name}{k}") for k in each])
    random = lambda k: 0.5 + F.pmod(F.xxhash64("word", F.lit(seed * 1000 + k)), F.lit(1000)) / 1000
    words = tables.store("words", counts.select("word").distinct().withColumn("no", F.monotonically_increasing_id()))
    total = words.count() or 1
    ads = tables.store("ads", _numbered_words(counts, words, "id", carry=("n",)))
    shares = words.select("no", F.array(*[random(k) / total for k in each]).alias("share"))
    mixes = ads.select("id", F.array(*[F.lit(1.0 / topics)] * topics).alias("mix"))
    for step in range(rounds):
        laid_out = ads.join(mixes, "id").select("id", "mix", F.inline(F.arrays_zip("nos", "ns")).alias("no", "n"))
        joint = laid_out.join(per_word(shares), "no").select("id", "no", "n", *[(F.col("share")[k] * F.col("mix")[k]).alias(f"j{k}") for k in each])
        weight = F.col("n") / sum((F.col(f"j{k}") for k in each), F.lit(1e-300))
        parts = joint.select("id", "no", weight.alias("weight"), *[f"j{k}" for k in each])
        sums = [F.sum(F.col(f"j{k}") * F.col("weight")).alias(f"s{k}") for k in each]
        sums = tables.store(f"sums{step}", parts.groupingSets([["id"], ["no"]], "id", "no").agg(*sums))
        per_id, per_no = sums.where("no is null"), sums.where("no is not null")
        per_topic = per_no.agg(*[F.sum(f"s{k}") for k in each]).first()
        # A little of every topic stays in each mix, so that none is lost for good.
        mixes = per_id.select("id", vector("s").alias("s")).select("id", F.transform("s", lambda x: (x + 0.01) / (F.aggregate("s", F.lit(0.0), lambda a, b: a + b) + 0.01 * topics)).alias("mix"))
        shares = per_no.select("no", F.array(*[F.col(f"s{k}") / F.lit(float(per_topic[k] or 1)) for k in each]).alias("share"))
    return mixes, shares.join(words, "no").select("word", "share")


def ad_topics(spark: SparkSession, folder: str, k: int = 10, top_words: int = 10, rounds: int = 12) -> DataFrame:
    """Per ad: its dominant topic, that topic's weight, the full topic mix, and the words
    most typical of that topic: those whose share there exceeds their usual one most."""
    bags = keyword_bags(table(spark, folder, "ad_lines"), table(spark, folder, "stop_words"), table(spark, folder, "dict_words"))
    counts = bags.where(F.col("id").isNotNull()).select("id", F.explode("words").alias("word")).groupBy("id", "word").agg(F.count(F.lit(1)).alias("n"))
    mixes, shares = topic_shares(counts, k, rounds)
    usual = F.aggregate("share", F.lit(0.0), lambda a, b: a + b) / k
    gain = lambda topic: F.col("share")[topic] * F.log(F.col("share")[topic] / usual)
    topics = None
    for topic in range(k):
        # A distributed top-k for each of the few topics.
        words = shares.where(F.col("share")[topic] > 0).select("word", gain(topic).alias("gain")).orderBy(F.desc("gain"), "word").limit(top_words)
        named = words.agg(F.sort_array(F.collect_list(F.struct((-F.col("gain")).alias("g"), "word")))["word"].alias("topic_words"))
        named = named.select(F.lit(topic).alias("topic"), "topic_words")
        topics = named if topics is None else topics.unionByName(named)
    best = mixes.select("id", "mix", F.array_max("mix").alias("weight"), (F.array_position("mix", F.array_max("mix")) - 1).cast("int").alias("topic"))
    return best.join(F.broadcast(topics), "topic").select("id", "topic", "weight", "mix", "topic_words")
