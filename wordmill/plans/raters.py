"""True labels from raters who disagree.

Each rater gets an own table of errors: how often a tweet of one true label is given another.
The tables follow from the likely labels and the likely labels from the tables, in turns
(expectation-maximization). A rater with few ratings is drawn towards the errors of all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordmill.operators.shared_tables import SharedTables
from wordmill.plans.tables import table

LABELS = ("negative", "neutral", "positive")
ROUNDS = 20
DRAWN = 10.0  # ratings' worth of everyone's errors in each rater's table
TIE = 1e-6


def error_tables(sums: DataFrame) -> DataFrame:
    """(rater_id, given, errors) from the expected ratings ``n`` of each rater and given label:
    for every true label, in the order of LABELS, the chance that this rater gives this one."""
    each = [F.get("n", F.lit(j)) for j in range(len(LABELS))]
    everyone = sums.groupBy("given").agg(*[F.sum(n).alias(f"all{j}") for j, n in enumerate(each)])
    own = sums.groupBy("rater_id").agg(*[F.sum(n).alias(f"own{j}") for j, n in enumerate(each)])
    # Three rows at most, for the labels that were ever given.
    totals = everyone.agg(*[F.sum(f"all{j}").alias(f"total{j}") for j in range(len(LABELS))])
    shares = everyone.crossJoin(totals).select("given", *[((F.col(f"all{j}") + 1) / (F.col(f"total{j}") + len(LABELS))).alias(f"share{j}") for j in range(len(LABELS))])
    chances = [(n + DRAWN * F.col(f"share{j}")) / (F.col(f"own{j}") + DRAWN) for j, n in enumerate(each)]
    return sums.join(own, "rater_id").join(F.broadcast(shares), "given").select("rater_id", "given", F.array(*chances).alias("errors"))


def true_labels(ratings: DataFrame, rounds: int = ROUNDS) -> tuple[DataFrame, DataFrame]:
    """The most likely label of every rated tweet, and each rater's table of errors.

    ``ratings`` has (file, line_no, rater_id, label); only those with one of LABELS count, each
    of several by one rater too. Returns (file, line_no, ratings, positive, negative, neutral,
    label) with the probabilities of each label, and (rater_id, given, errors).
    """
    tables = SharedTables(ratings.sparkSession)
    usable = ratings.where(F.col("label").isin(*LABELS)).groupBy("file", "line_no", "rater_id", F.col("label").alias("given")).agg(F.count(F.lit(1)).alias("times"))
    given = F.collect_list(F.struct("rater_id", "given", "times")).alias("given")
    counts = [F.sum(F.when(F.col("given") == name, F.col("times")).otherwise(0)) for name in LABELS]
    tweets = usable.groupBy("file", "line_no").agg(given, F.sum("times").alias("ratings"), F.array(*counts).alias("votes"))
    tweets = tables.store("tweets", tweets.select("file", "line_no", "ratings", "given", F.transform("votes", lambda n: n / F.col("ratings")).alias("p")))
    n_tweets = tweets.count() or 1
    ratings_of = tables.store("ratings", tweets.select("file", "line_no", "ratings", F.explode("given").alias("r")).select("file", "line_no", "ratings", "r.*"))

    likely = tweets.select("given", "p")
    for turn in range(rounds):
        # A row without a rater stands for the tweet itself, so that one pass gives the prior too.
        itself = F.array(F.struct(F.lit(None).cast(ratings.schema["rater_id"].dataType).alias("rater_id"), F.lit("").alias("given"), F.lit(1).cast("long").alias("times")))
        rows = likely.select("p", F.explode(F.concat("given", itself)).alias("r"))
        sums = rows.groupBy("r.rater_id", "r.given").agg(F.array(*[F.sum(F.col("p")[j] * F.col("r.times")) for j in range(len(LABELS))]).alias("n"))
        sums = tables.store(f"sums{turn}", sums)
        prior = sums.where("given = ''").select("n").first()
        errors = error_tables(sums.where("given <> ''"))
        logs = [F.sum(F.log(F.col("errors")[j]) * F.col("times")) for j in range(len(LABELS))]
        judged = ratings_of.join(errors, ["rater_id", "given"]).groupBy("file", "line_no", "ratings").agg(F.array(*logs).alias("logs"), given)
        priors = F.array(*[F.lit(float(x) / n_tweets) for x in (prior.n if prior else [1.0] * len(LABELS))])
        scores = F.zip_with("logs", priors, lambda score, share: score + F.log(share))
        judged = judged.select("file", "line_no", "ratings", "given", scores.alias("scores"))
        weights = F.transform("scores", lambda x: F.when(x.isNull(), 0.0).otherwise(F.exp(x - F.array_max("scores"))))
        total = F.aggregate("w", F.lit(0.0), lambda a, x: a + x)
        likely = judged.withColumn("w", weights).select("file", "line_no", "ratings", "given", F.transform("w", lambda x: x / total).alias("p"))
    chance = dict(zip(LABELS, (F.col("p")[j] for j in range(len(LABELS)))))
    label = F.lit(None)
    for name in reversed(LABELS):
        label = F.when(chance[name] >= F.array_max("p") - TIE, name).otherwise(label)
    found = likely.select("file", "line_no", "ratings", *[chance[name].alias(name) for name in ("positive", "negative", "neutral")], label.alias("label"))
    return found, tables.store("errors", errors)


def reconciled_tweet_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """The most likely true sentiment of every tweet that people rated."""
    return true_labels(table(spark, folder, "tweet_ratings"))[0]


def run_rating_reconciliation(spark: SparkSession, ratings: str, output: str) -> None:
    """From rating rows at ``ratings``, write the likely labels to ``<output>/labels`` and each
    rater's table of errors to ``<output>/errors``, replacing earlier output."""
    labels, errors = true_labels(spark.read.parquet(ratings))
    labels.write.mode("overwrite").parquet(f"{output.rstrip('/')}/labels")
    errors.write.mode("overwrite").parquet(f"{output.rstrip('/')}/errors")
