"""What happens in the tweet feed over time: coordinated posts, bursts of words, active users."""

from __future__ import annotations

import math
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wordmill.functions.text import field, parse_feed_time, tokens, utc_hour
from wordmill.operators.shared_tables import SharedTables
from wordmill.plans.sentiment import tweets
from wordmill.plans.tables import table

WINDOW_SECONDS = 600
LEAST_SCORE = 3.0
TIE = 1e-9
# Size of a day's user summary: 2 ** 16 registers keep an estimate within about 0.4 %.
SUMMARY_SIZE = 16


def coordinated_posts(lines: DataFrame, seconds: int = WINDOW_SECONDS) -> DataFrame:
    """(user_a, user_b, matches, texts, first_at): pairs of users who post an equal text at most
    ``seconds`` apart.

    Times are cut into spans of that length, and a user's posts of one text in a span are one
    row, so an account that repeats itself all day never meets itself and has at most as many
    moments in a row as a span has seconds.
    """
    posts = lines.select(
        "file",
        "line_no",
        F.unix_timestamp(parse_feed_time(field("line", "|", 1))).alias("at"),
        field("line", "|", 2).alias("user"),
        F.struct(F.xxhash64(field("line", "|", 10)).alias("x"), F.xxhash64(F.lit(7), field("line", "|", 10)).alias("y"), field("line", "|", 10).isNotNull().alias("known")).alias("text"),
    )
    # Stored, as a filter on the time would otherwise read every time twice.
    tables = SharedTables(lines.sparkSession)
    posts = tables.store("posts", posts.distinct()).where("at is not null and user is not null and text.known")
    moments = posts.groupBy("text", "user", "at").agg(F.count(F.lit(1)).alias("n"))
    spans = moments.groupBy("text", "user", F.floor(F.col("at") / seconds).alias("span")).agg(F.collect_list(F.struct("at", "n")).alias("posts"))
    spans = tables.store("spans", spans)

    a = spans.select(F.col("user").alias("user_a"), "text", "span", F.col("posts").alias("posts_a"))
    near = F.explode(F.array(*[F.col("span") + k for k in (-1, 0, 1)])).alias("span")
    b = spans.select(F.col("user").alias("user_b"), "text", near, F.col("posts").alias("posts_b"))
    pairs = a.join(b, ["text", "span"]).where("user_a < user_b")
    match = lambda x, y: F.struct((x["n"] * y["n"]).alias("n"), F.least(x["at"], y["at"]).alias("at"))
    found = F.flatten(F.transform("posts_a", lambda x: F.transform(F.filter("posts_b", lambda y: F.abs(x["at"] - y["at"]) <= seconds), lambda y: match(x, y))))
    pairs = pairs.select("user_a", "user_b", "text", found.alias("found")).where(F.size("found") > 0)
    total = F.aggregate("found.n", F.lit(0).cast("long"), lambda s, n: s + n)
    per_text = pairs.groupBy("user_a", "user_b", "text").agg(F.sum(total).alias("n"), F.min(F.array_min("found.at")).alias("at"))
    return per_text.groupBy("user_a", "user_b").agg(F.sum("n").alias("matches"), F.count(F.lit(1)).alias("texts"), F.timestamp_seconds(F.min("at")).alias("first_at"))


def coordinated_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Accounts that post the same text within ten minutes of each other."""
    return coordinated_posts(table(spark, folder, "tweet_lines"))


def bursts(lines: DataFrame, least: float = LEAST_SCORE) -> DataFrame:
    """(word, first_hour, last_hour, tweets, expected, score): per word the run of hours in which
    it stands out most, if its score reaches ``least``.

    A run's score is ln 2 for each tweet with the word, less the tweets expected at the word's
    usual rate; it is greatest where the rate doubles. One pass over a word's hours finds it:
    a run goes on as long as that is better than starting anew. Only hours in which the word
    occurs are kept, and running totals of all tweets stand for those between.
    """
    tables = SharedTables(lines.sparkSession)
    tw = tweets(lines).select(utc_hour("created_at").alias("hour"), F.array_distinct(tokens("text")).alias("words"))
    tw = tables.store("words", tw).where("hour is not null")
    hourly = tw.groupBy("hour").agg(F.count(F.lit(1)).alias("d"))
    # One row for each hour of the feed.
    upto = F.sum("d").over(Window.orderBy("hour"))
    hours = tables.store("hours", hourly.select("hour", (upto - F.col("d")).alias("before"), upto.alias("upto")))
    total = hours.agg(F.max("upto")).first()[0] or 1
    counts = tw.select("hour", F.explode("words").alias("word")).groupBy("word", "hour").agg(F.count(F.lit(1)).alias("r"))
    series = counts.join(hours, "hour").groupBy("word").agg(F.sort_array(F.collect_list(F.struct("hour", "r", "before", "upto"))).alias("s"), F.sum("r").alias("all"))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for word, hour, r, before, upto, every in batch.itertuples(index=False):
                rate, now, best = every / total, None, None
                for at, n, low, high in zip(hour.tolist(), r.tolist(), before.tolist(), upto.tolist()):
                    alone = n * math.log(2) - rate * (high - low)
                    if now:
                        longer = (now[1] + n) * math.log(2) - rate * (high - now[2])
                    now = (now[0], now[1] + n, now[2]) if now and longer > alone + TIE else (at, n, low)
                    score = now[1] * math.log(2) - rate * (high - now[2])
                    more = score - best[0] if best else 1.0
                    if more > TIE or more >= -TIE and at - now[0] < best[2] - best[1]:
                        best = score, now[0], at, now[1], rate * (high - now[2])
                if best[0] >= least:
                    found.append((word, *best[1:], best[0]))
            yield pd.DataFrame(found, columns=["word", "first", "last", "tweets", "expected", "score"])

    rows = series.select("word", F.transform("s.hour", lambda hour: F.unix_timestamp(hour)).alias("hour"), "s.r", "s.before", "s.upto", "all")
    found = rows.mapInPandas(run, "word string, first long, last long, tweets long, expected double, score double")
    return found.select("word", F.timestamp_seconds("first").alias("first_hour"), F.timestamp_seconds("last").alias("last_hour"), "tweets", "expected", "score")


def word_bursts(spark: SparkSession, folder: str) -> DataFrame:
    """Words that tweets suddenly used far above their usual rate, and when."""
    return bursts(table(spark, folder, "tweet_lines"))


def daily_users(lines: DataFrame) -> DataFrame:
    """(day, users): a small mergeable summary of the users who tweeted on each UTC day."""
    day = F.date_from_unix_date(F.floor(F.unix_timestamp("created_at") / 86400).cast("int")).alias("day")
    rows = tweets(lines).select(day, "user_id").where("day is not null and user_id is not null")
    return rows.groupBy("day").agg(F.hll_sketch_agg("user_id", SUMMARY_SIZE).alias("users"))


def add_daily_users(lines: DataFrame, store: str, batch: str) -> None:
    """Store the summaries of newly landed ``lines`` under ``<store>/batch=<batch>``.

    Late tweets add to the summary of their own day when the store is read. Loading a batch
    again, or a file that landed twice, changes nothing.
    """
    daily_users(lines).write.mode("overwrite").parquet(f"{store.rstrip('/')}/batch={batch}")


def users_by_period(summaries: DataFrame) -> DataFrame:
    """(from_day, to_day, users) for any two days with tweets, estimated from (day, users)
    summaries alone; there may be several for one day."""
    days = summaries.groupBy("day").agg(F.hll_union_agg("users").alias("users"))
    days = SharedTables(summaries.sparkSession).store("days", days)
    known = days.agg(F.sort_array(F.collect_list("day"))).scalar()
    spans = days.select(F.explode(known).alias("from_day"), F.col("day").alias("to_day"), "users").where("from_day <= to_day")
    upto = Window.partitionBy("from_day").orderBy("to_day")
    return spans.select("from_day", "to_day", F.hll_sketch_estimate(F.hll_union_agg("users").over(upto)).cast("double").alias("users"))


def distinct_users_by_period(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct users of every period of days, from stored daily summaries of the feed."""
    store = f"{SharedTables(spark).folder}/daily-users"
    add_daily_users(table(spark, folder, "tweet_lines"), store, "0")
    return users_by_period(spark.read.parquet(store))
