"""Influence of accounts in the tweet feed, from who mentions whom."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wordmill.functions.text import field
from wordmill.operators.shared_tables import SharedTables
from wordmill.plans.tables import table

MENTION = r"@([\p{L}\p{Nd}_]+)"
DAMPING = 0.85


def _account(name: Column) -> Column:
    return F.translate(name, ascii_uppercase, ascii_lowercase)


def influence(links: DataFrame, accounts: DataFrame, rounds: int = 10) -> DataFrame:
    """(account, mentioned_by, influence) after ``rounds`` of passing influence along links.

    ``links`` has distinct (a, b) rows, a mentioning b. Influence starts equal and sums to 1:
    an account passes DAMPING of its own on to those it mentions, or to all when it mentions
    nobody. Sums per account start inside the tasks, so a much-mentioned account is no
    burden; each round is stored.
    """
    tables = SharedTables(links.sparkSession)
    links = tables.store("links", links)
    given = links.groupBy("a").agg(F.count(F.lit(1)).alias("gives")).withColumnRenamed("a", "account")
    taken = links.groupBy("b").agg(F.count(F.lit(1)).alias("mentioned_by")).withColumnRenamed("b", "account")
    nodes = accounts.join(given, "account", "left").join(taken, "account", "left")
    nodes = tables.store("nodes", nodes.select("account", "gives", F.coalesce("mentioned_by", F.lit(0)).cast("long").alias("mentioned_by")))
    n = nodes.count() or 1
    ranks = nodes.withColumn("r", F.lit(1.0 / n))
    for k in range(rounds):
        idle = ranks.where("gives is null").agg(F.coalesce(F.sum("r"), F.lit(0.0))).first()[0]
        passed = ranks.where("gives is not null").select(F.col("account").alias("a"), (F.col("r") / F.col("gives")).alias("part"))
        got = links.join(passed, "a").groupBy(F.col("b").alias("account")).agg(F.sum("part").alias("got"))
        new = (1 - DAMPING) / n + DAMPING * (F.coalesce("got", F.lit(0.0)) + idle / n)
        ranks = tables.store(f"round{k}", ranks.drop("r").join(got, "account", "left").select("account", "gives", "mentioned_by", new.alias("r")))
    return ranks.select("account", "mentioned_by", F.col("r").alias("influence"))


def mention_influence(spark: SparkSession, folder: str) -> DataFrame:
    """Every account that writes or is mentioned, with its influence over ten rounds."""
    line = table(spark, folder, "tweet_lines")
    mentions = F.regexp_extract_all(F.coalesce(field("line", "|", 10), F.lit("")), F.lit(MENTION), F.lit(1))
    tweets = line.select(_account(field("line", "|", 3)).alias("a"), F.array_distinct(F.transform(mentions, _account)).alias("all")).where("a <> ''")
    pairs = SharedTables(spark).store("mentions", tweets.select("a", F.explode_outer("all").alias("b")).distinct())
    accounts = pairs.select(F.col("a").alias("account")).union(pairs.where("b is not null").select("b")).distinct()
    return influence(pairs.where("b is not null and a <> b"), accounts)
