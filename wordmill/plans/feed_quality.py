"""Data-quality jobs over the raw landed lines: line validation with quarantine, files
landed twice, late lines and repeated tweet texts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wordmill.functions.text import field, parse_feed_time
from wordmill.plans.tables import table

# An ad id is a UUID: hex digits grouped 8-4-4-4-12 by hyphens, either case.
UUID_PATTERN = "^[0-9A-Fa-f]{8}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{12}\\z"
# The UTC arrival hour written in a feed file name: feed/YYYY-MM-DD/HH/...
FEED_FILE_HOUR = r"^feed/(\d{4}-\d{2}-\d{2})/(\d{2})/"


def _count_char(line: Column, ch: str) -> Column:
    return F.length(line) - F.length(F.replace(line, F.lit(ch), F.lit("")))


def tweet_line_status(line: Column) -> Column:
    """'blank', 'short', 'long', 'bad_time', 'no_user', 'no_text' or 'ok' (first that applies)."""
    pipes = _count_char(line, "|")
    return (
        F.when(line == "", "blank")
        .when(pipes < 9, "short")
        .when(pipes > 9, "long")
        .when(parse_feed_time(F.split_part(line, F.lit("|"), F.lit(1))).isNull(), "bad_time")
        .when(~F.split_part(line, F.lit("|"), F.lit(2)).rlike(r"^[0-9]+\z"), "no_user")
        .when(F.split_part(line, F.lit("|"), F.lit(10)) == "", "no_text")
        .otherwise("ok")
    )


def ad_line_status(line: Column) -> Column:
    """'blank', 'bad_id', 'no_text', 'cut' or 'ok' (first that applies)."""
    commas = _count_char(line, ",")
    text = F.split_part(line, F.lit(","), F.lit(2))
    return (
        F.when(line == "", "blank")
        .when(~F.split_part(line, F.lit(","), F.lit(1)).rlike(UUID_PATTERN), "bad_id")
        .when((commas == 0) | (F.regexp_replace(text, '"', "") == ""), "no_text")
        .when(commas >= 2, "cut")
        .otherwise("ok")
    )


def classify_lines(lines: DataFrame, status: Column) -> DataFrame:
    """file, line_no, status and the raw line, for every line (copies included)."""
    return lines.select("file", "line_no", status.alias("status"), "line")


def quarantine(classified: DataFrame, quarantine_path: str) -> DataFrame:
    """Write the defective lines (status and raw line) to ``quarantine_path`` as parquet,
    replacing earlier output, and return the number of lines per status."""
    classified.where(F.col("status") != "ok").write.mode("overwrite").parquet(quarantine_path)
    return classified.groupBy("status").agg(F.count(F.lit(1)).alias("lines"))


def validate_tweet_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every feed line with its status: well-formed ('ok') or its first defect."""
    return classify_lines(table(spark, folder, "tweet_lines"), tweet_line_status(F.col("line"))).drop("line")


def validate_ad_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every export line with its status: well-formed ('ok') or its first defect."""
    return classify_lines(table(spark, folder, "ad_lines"), ad_line_status(F.col("line"))).drop("line")


def run_tweet_validation(spark: SparkSession, feed: str, quarantine_path: str) -> DataFrame:
    """Validate a feed line table, quarantine the defective lines, report lines per status."""
    return quarantine(classify_lines(spark.read.parquet(feed), tweet_line_status(F.col("line"))), quarantine_path)


def run_ad_validation(spark: SparkSession, exports: str, quarantine_path: str) -> DataFrame:
    """Validate an export line table, quarantine the defective lines, report lines per status."""
    return quarantine(classify_lines(spark.read.parquet(exports), ad_line_status(F.col("line"))), quarantine_path)


def redelivered_tweet_files(spark: SparkSession, folder: str) -> DataFrame:
    """Feed files in which some line number occurs more than once: rows, distinct lines,
    and the largest number of rows sharing one line number."""
    per_line = table(spark, folder, "tweet_lines").groupBy("file", "line_no").agg(F.count(F.lit(1)).alias("c"))
    per_file = per_line.groupBy("file").agg(
        F.sum("c").alias("rows"), F.count(F.lit(1)).alias("lines"), F.max("c").alias("copies")
    )
    return per_file.where(F.col("copies") > 1)


def file_hour(file: Column) -> Column:
    """Start of the UTC hour in a feed file name."""
    return F.try_to_timestamp(
        F.concat(F.regexp_extract(file, FEED_FILE_HOUR, 1), F.lit(" "), F.regexp_extract(file, FEED_FILE_HOUR, 2), F.lit(" +0000")),
        F.lit("yyyy-MM-dd HH Z"),
    )


def late_tweet_lines(spark: SparkSession, folder: str, hours: int = 1) -> DataFrame:
    """Lines whose tweet was created more than ``hours`` before the start of its file's
    hour, with the lag in whole minutes (rounded down)."""
    lines = table(spark, folder, "tweet_lines")
    t = lines.select("file", "line_no", parse_feed_time(field("line", "|", 1)).alias("created_at"), file_hour(F.col("file")).alias("_start"))
    lag_seconds = F.unix_timestamp("_start") - F.unix_timestamp("created_at")
    return t.where(F.col("created_at") < F.col("_start") - F.make_interval(hours=F.lit(hours))).select(
        "file", "line_no", "created_at", F.floor(lag_seconds / 60).cast("long").alias("lag_minutes")
    )


def repeated_tweet_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Tweet texts held by at least two distinct feed lines, with their users.

    Copies of a line are removed first, keyed by (file, line_no); then texts are grouped.
    A hot text (a promotion repeated thousands of times) is spread by the partial
    aggregation on (text, user) before its final group.
    """
    lines = table(spark, folder, "tweet_lines").select(
        "file", "line_no", field("line", "|", 10).alias("text"), field("line", "|", 2).alias("user_id")
    )
    once = lines.groupBy("file", "line_no").agg(F.any_value("text").alias("text"), F.any_value("user_id").alias("user_id"))
    per_user = once.where(F.col("text").isNotNull()).groupBy("text", "user_id").agg(F.count(F.lit(1)).alias("n"))
    per_text = per_user.groupBy("text").agg(F.sum("n").alias("tweets"), F.count("user_id").alias("users"))
    return per_text.where(F.col("tweets") >= 2)
