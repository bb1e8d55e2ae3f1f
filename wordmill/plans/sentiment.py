"""The sentiment job and its building blocks: tweets scored against good and bad lists.

Each feed line is one tweet (copies of a twice-landed file included, unless a query says
otherwise). A tweet's text is field 10 of its '|'-separated line. Its tokens are runs of
ASCII letters, digits and '-', lower-cased. Its score is the sum, over its tokens, of the
scores of equal lexicon entries (+1 per good line, -1 per bad line). A tweet with no
matching token has no score; one whose matches cancel is Neutral.

Functions taking DataFrames do the work; the ``(spark, folder)`` functions read the
input tables from a folder and return the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wordmill.functions.text import field, hashtags, parse_feed_time, sentiment_label, tokens, utc_hour
from wordmill.operators.lexicon import lexicon_net, match_lexicon, score_documents
from wordmill.operators.numbering import dense_number
from wordmill.plans.tables import table
from wordmill.sources.lines import lexicon, parse_tweet_lines, read_lines, word_lists
from wordmill.sources.sinks import tsv_lines, write_lines


# ---------------------------------------------------------------------------------------
# Building blocks on DataFrames


def tweets(lines: DataFrame) -> DataFrame:
    """One row per feed line with a unique ``tweet_id``, ``user_id``, ``created_at`` and ``text``.

    Lines are read as the ten positional fields of the feed schema (the planner keeps
    only the fields a query uses). The id is assigned before any tokenizing, so every
    line (each copy of a repeated line too) stays a separate tweet.
    """
    return parse_tweet_lines(lines).select(
        "file",
        "line_no",
        F.monotonically_increasing_id().alias("tweet_id"),
        F.col("f2").alias("user_id"),
        parse_feed_time("f1").alias("created_at"),
        "text",
    )


def tweet_token_rows(tw: DataFrame, carry: list[str]) -> DataFrame:
    """One row per token occurrence, with the ``carry`` columns of its tweet and ``word``."""
    return tw.select(*carry, F.explode(tokens("text")).alias("word"))


def scored_tweets(tw: DataFrame, lex: DataFrame, carry: list[str]) -> DataFrame:
    """Scored tweets only: ``tweet_id``, the ``carry`` columns, ``score`` and ``sentiment``.

    ``carry`` columns depend on the tweet alone, so grouping by them with the id changes
    nothing but keeps them without a join back to the feed.
    """
    keys = ["tweet_id", *[c for c in carry if c != "tweet_id"]]
    scores = score_documents(tweet_token_rows(tw, keys), lex, keys)
    return scores.withColumn("sentiment", sentiment_label("score"))


def count_labels(scored: DataFrame, drop_neutral: bool = True) -> DataFrame:
    """Tweets per label; labels without tweets have no row. Neutral is dropped by default."""
    counts = scored.groupBy("sentiment").agg(F.count(F.lit(1)).alias("n"))
    if drop_neutral:
        counts = counts.where(F.col("sentiment") != "Neutral")
    return counts


def sentiment_counts(lines: DataFrame, good: DataFrame, bad: DataFrame) -> DataFrame:
    """Positive and negative tweet counts of a feed: the sentiment job's result."""
    return count_labels(scored_tweets(tweets(lines), lexicon(good, bad), []))


def label_counts_by(tw: DataFrame, lex: DataFrame, key: str) -> DataFrame:
    """Per non-NULL value of ``key`` (a column of ``tw``): all tweets, then scored tweets per label.

    The feed is read once for its tweets and once for their scores, and both are counted in one
    aggregation. Only partial counts are shuffled for it, which keeps a hot key (one account
    writing a tenth of the feed) cheap, and no counts have to be sorted and joined.
    """
    tw = tw.where(F.col(key).isNotNull())
    # Next to the row's id, the filter uses the key as computed; alone, it would compute it again.
    every = tw.select(key, "tweet_id", F.lit(None).cast("string").alias("sentiment"))
    scored = scored_tweets(tw, lex, [key]).select(key, F.lit(None).cast("long").alias("tweet_id"), "sentiment")
    return every.union(scored).groupBy(key).agg(
        F.count("tweet_id").alias("tweets"),
        F.count_if(F.col("sentiment") == "Positive").alias("positive"),
        F.count_if(F.col("sentiment") == "Negative").alias("negative"),
        F.count_if(F.col("sentiment") == "Neutral").alias("neutral"),
    )


# ---------------------------------------------------------------------------------------
# Queries over a folder of tables


def _inputs(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return table(spark, folder, "tweet_lines"), table(spark, folder, "good_words"), table(spark, folder, "bad_words")


def parse_tweet_lines_query(spark: SparkSession, folder: str) -> DataFrame:
    """Feed lines split into the ten positional fields of the tweet schema."""
    return parse_tweet_lines(table(spark, folder, "tweet_lines"))


def number_tweet_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every feed line with a dense id 1..N in (file, line_no) order, and its text."""
    lines = table(spark, folder, "tweet_lines").select("file", "line_no", field("line", "|", 10).alias("text"))
    return dense_number(lines, "file", "line_no").select("id", "file", "line_no", "text")


def load_word_lists(spark: SparkSession, folder: str) -> DataFrame:
    """The good, bad and stop lists as the jobs see them, tagged by list."""
    return word_lists(table(spark, folder, "good_words"), table(spark, folder, "bad_words"), table(spark, folder, "stop_words"))


def build_lexicon(spark: SparkSession, folder: str) -> DataFrame:
    """The scored lexicon: +1 per good line, -1 per bad line."""
    return lexicon(table(spark, folder, "good_words"), table(spark, folder, "bad_words"))


def tweet_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """One row per tweet token occurrence: file, line_no, word."""
    return tweet_token_rows(tweets(table(spark, folder, "tweet_lines")), ["file", "line_no"])


def tweet_lexicon_matches(spark: SparkSession, folder: str) -> DataFrame:
    """One row per tweet token and equal lexicon entry: file, line_no, word, score."""
    lines, good, bad = _inputs(spark, folder)
    toks = tweet_token_rows(tweets(lines), ["file", "line_no"])
    return match_lexicon(toks, lexicon(good, bad)).select("file", "line_no", "word", "score")


def tweet_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Per scored tweet: file, line_no, score (good minus bad words)."""
    lines, good, bad = _inputs(spark, folder)
    return scored_tweets(tweets(lines), lexicon(good, bad), ["file", "line_no"]).select("file", "line_no", "score")


def tweet_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Per scored tweet: file, line_no, score and its Positive/Negative/Neutral label."""
    lines, good, bad = _inputs(spark, folder)
    return scored_tweets(tweets(lines), lexicon(good, bad), ["file", "line_no"]).select(
        "file", "line_no", "score", "sentiment"
    )


def tweet_sentiment_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Positive and negative tweet counts over the raw feed."""
    return sentiment_counts(*_inputs(spark, folder))


def tweet_sentiment_counts_once(spark: SparkSession, folder: str) -> DataFrame:
    """Label counts in which copies of a twice-landed line count once.

    Copies are identical, so they score alike: scoring runs per row and the (much
    smaller) set of scored tweets is deduplicated by (file, line_no) afterwards, instead
    of shuffling the whole feed to deduplicate it first.
    """
    lines, good, bad = _inputs(spark, folder)
    scored = scored_tweets(tweets(lines), lexicon(good, bad), ["file", "line_no"])
    once = scored.groupBy("file", "line_no").agg(F.any_value("sentiment").alias("sentiment"))
    return count_labels(once)


def sentiment_tsv_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The text lines the sentiment job writes: 'label<TAB>count'."""
    return tsv_lines(tweet_sentiment_counts(spark, folder), ["sentiment", "n"])


def run_sentiment_job(spark: SparkSession, feed: str, good: str, bad: str, output: str, fmt: str = "parquet") -> DataFrame:
    """The sentiment job, file to file: read the feed and both lists from the given
    locations (line tables, or plain text files with ``fmt='text'``), count positive and
    negative tweets, and write 'label<TAB>count' lines to ``output``, replacing earlier
    output. Returns the counts."""
    counts = sentiment_counts(read_lines(spark, feed, fmt), read_lines(spark, good, fmt), read_lines(spark, bad, fmt))
    write_lines(tsv_lines(counts, ["sentiment", "n"]), output)
    return counts


def lexicon_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Lexicon words listed twice, or on both lists, with their net weight."""
    lists = word_lists(table(spark, folder, "good_words"), table(spark, folder, "bad_words"),
                       table(spark, folder, "stop_words")).where(F.col("list") != "stop")
    per_word = lists.where(F.col("word").isNotNull()).groupBy("word").agg(
        F.count_if(F.col("list") == "good").alias("good"), F.count_if(F.col("list") == "bad").alias("bad")
    )
    return per_word.where(((F.col("good") > 0) & (F.col("bad") > 0)) | (F.col("good") > 1) | (F.col("bad") > 1)).select(
        "word", "good", "bad", (F.col("good") - F.col("bad")).alias("net")
    )


def _per_tweet_distinct(tw: DataFrame) -> DataFrame:
    """(word, occurrences, in_tweet) rows: every occurrence counts once in ``occurrences``
    and every distinct word of a tweet once in ``in_tweet``; one explode, no shuffle."""
    toks = tokens("text")
    items = F.concat(
        F.transform(toks, lambda w: F.struct(w.alias("word"), F.lit(1).alias("occ"), F.lit(0).alias("tw"))),
        F.transform(F.array_distinct(toks), lambda w: F.struct(w.alias("word"), F.lit(0).alias("occ"), F.lit(1).alias("tw"))),
    )
    return tw.select(F.explode(items).alias("t")).select("t.word", "t.occ", "t.tw")


def tweet_word_frequencies(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct tweet token: total occurrences and tweets containing it."""
    rows = _per_tweet_distinct(tweets(table(spark, folder, "tweet_lines")))
    return rows.groupBy("word").agg(
        F.sum("occ").cast("long").alias("occurrences"), F.sum("tw").cast("long").alias("tweets")
    )


def lexicon_word_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Per lexicon word found in tweets: net weight, occurrences and tweets holding it."""
    lines, good, bad = _inputs(spark, folder)
    rows = _per_tweet_distinct(tweets(lines))
    net = lexicon_net(lexicon(good, bad)).select("word", "net")
    return rows.join(net, "word").groupBy("word", "net").agg(
        F.sum("occ").cast("long").alias("occurrences"), F.sum("tw").cast("long").alias("tweets")
    ).select("word", "net", "occurrences", "tweets")


def unmatched_lexicon_entries(spark: SparkSession, folder: str) -> DataFrame:
    """Lexicon words equal to no tweet token, which list(s) hold them, and why.

    The matched words are found by joining tokens with the small lexicon (broadcast) and
    deduplicating: the result is at most the lexicon's size, so the tweet vocabulary is
    never shuffled.
    """
    lines, good, bad = _inputs(spark, folder)
    lists = lexicon(good, bad).where(F.col("word").isNotNull() & (F.col("word") != ""))
    per_word = lists.groupBy("word").agg(
        F.max(F.col("score") > 0).alias("in_good"), F.max(F.col("score") < 0).alias("in_bad")
    )
    toks = tweet_token_rows(tweets(lines), [])
    matched = toks.join(per_word.select("word"), "word", "left_semi").distinct()
    unmatched = per_word.join(matched, "word", "left_anti")
    return unmatched.select(
        "word",
        F.when(F.col("in_good") & F.col("in_bad"), "both").when(F.col("in_good"), "good").otherwise("bad").alias("list"),
        F.when(F.col("word").rlike(r"^[a-z0-9-]+\z"), "unused").otherwise("unreachable").alias("reason"),
    )


def sentiment_by_user(spark: SparkSession, folder: str) -> DataFrame:
    """Per user: tweets, and positive, negative, neutral and unmatched tweet counts."""
    lines, good, bad = _inputs(spark, folder)
    out = label_counts_by(tweets(lines), lexicon(good, bad), "user_id")
    return out.select(
        "user_id", "tweets", "positive", "negative", "neutral",
        (F.col("tweets") - F.col("positive") - F.col("negative") - F.col("neutral")).alias("unmatched"),
    )


def top_users_by_net_sentiment(spark: SparkSession, folder: str, k: int = 100) -> DataFrame:
    """The ``k`` users with the highest positive-minus-negative tweet count."""
    lines, good, bad = _inputs(spark, folder)
    per_user = label_counts_by(tweets(lines), lexicon(good, bad), "user_id").select(
        "user_id", (F.col("positive") - F.col("negative")).alias("net"), "positive", "negative"
    )
    top = per_user.orderBy(F.col("net").desc(), F.col("user_id").asc()).limit(k)
    # The window only sees the k rows left after the distributed top-k.
    rank = F.row_number().over(Window.orderBy(F.col("net").desc(), F.col("user_id").asc()))
    return top.select(rank.cast("int").alias("rank"), "user_id", "net", "positive", "negative")


def sentiment_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC hour of creation: tweets and scored tweets per label."""
    lines, good, bad = _inputs(spark, folder)
    tw = tweets(lines).withColumn("hour", utc_hour("created_at"))
    return label_counts_by(tw, lexicon(good, bad), "hour")


def sentiment_by_hashtag(spark: SparkSession, folder: str) -> DataFrame:
    """Per hashtag: tweets carrying it, and how many of those are positive or negative."""
    lines, good, bad = _inputs(spark, folder)
    tw = tweets(lines).withColumn("tags", hashtags("text")).where(F.size("tags") > 0)
    per_tag = tw.select(F.explode("tags").alias("tag")).groupBy("tag").agg(F.count(F.lit(1)).alias("tweets"))
    # Only matched tokens carry the tag array through the scoring join.
    toks = tw.select("tweet_id", "tags", F.explode(tokens("text")).alias("word"))
    matched = toks.join(lexicon_net(lexicon(good, bad)).select("word", "net"), "word")
    scored = matched.groupBy("tweet_id").agg(F.sum("net").alias("score"), F.any_value("tags").alias("tags"))
    labelled = scored.select(F.explode("tags").alias("tag"), sentiment_label("score").alias("sentiment")).groupBy("tag").agg(
        F.count_if(F.col("sentiment") == "Positive").alias("positive"),
        F.count_if(F.col("sentiment") == "Negative").alias("negative"),
    )
    return per_tag.join(labelled, "tag", "left").select(
        "tag", "tweets", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("positive", "negative")]
    )
