"""The history of job-ad texts: which text was in force when, and what changed between two."""

from __future__ import annotations

import datetime
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wordmill.operators import alignment
from wordmill.operators.shared_tables import SharedTables
from wordmill.plans.postings import ad_records
from wordmill.plans.tables import table

# The alignment runs in Python workers that need not have this package installed.
cloudpickle.register_pickle_by_value(alignment)

EXPORT_DAY = r"^ads/([0-9]{4}-[0-9]{2}-[0-9]{2})/"
CHANGES = "id string, version int, removed bigint, added bigint, edits array<struct<op: string, words: array<string>>>"


def text_versions(records: DataFrame) -> DataFrame:
    """(id, version, valid_from, valid_to, text) from the (id, file, line_no, text) records of
    exports.

    The last record of a day counts for the day. Records in a row with an equal text are one
    version, which holds until the next one starts; the last has no ``valid_to``. Files
    without a date in their name are left out.
    """
    day = F.try_to_date(F.regexp_extract("file", EXPORT_DAY, 1), "yyyy-MM-dd")
    dated = records.withColumn("day", day).where("day is not null and id is not null")
    daily = dated.groupBy("id", "day").agg(F.max(F.struct("file", "line_no", "text"))["text"].alias("text"))
    by_day = Window.partitionBy("id").orderBy("day")
    starts = daily.withColumn("before", F.lag("text").over(by_day)).where("before is null or before <> text")
    return starts.select(
        "id",
        F.row_number().over(by_day).cast("int").alias("version"),
        F.col("day").alias("valid_from"),
        F.lead("day").over(by_day).alias("valid_to"),
        "text",
    )


def texts_on(history: DataFrame, day: datetime.date) -> DataFrame:
    """(id, version, text) of every ad's text in force on ``day``; ads that came later are absent."""
    held = (F.col("valid_from") <= F.lit(day)) & (F.col("valid_to").isNull() | (F.col("valid_to") > F.lit(day)))
    return history.where(held).select("id", "version", "text")


def texts_as_of(history: DataFrame, asked: DataFrame) -> DataFrame:
    """``asked`` (id, day, ...) with the ``version`` and ``text`` in force then, null if none."""
    held = history.withColumnRenamed("id", "_id")
    on = (F.col("id") == F.col("_id")) & (F.col("day") >= F.col("valid_from")) & (F.col("valid_to").isNull() | (F.col("day") < F.col("valid_to")))
    return asked.join(held, on, "left").select(*asked.columns, "version", "text")


def text_changes(history: DataFrame) -> DataFrame:
    """(id, version, removed, added, edits) for every version after an ad's first: the words
    to keep, remove and add, in text order, to get from the version before to this one.
    No list of edits removes and adds fewer words."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words = lambda text: [w for w in text.replace("\t", " ").replace("\n", " ").replace("\r", " ").split(" ") if w]
        for batch in batches:
            scripts = [alignment.edit_script(words(a), words(b)) for a, b in zip(batch["before"], batch["text"])]
            count = lambda op: [sum(len(w) for kind, w in s if kind == op) for s in scripts]
            edits = [[{"op": op, "words": w} for op, w in s] for s in scripts]
            yield pd.DataFrame({"id": batch["id"], "version": batch["version"], "removed": count("remove"), "added": count("add"), "edits": edits})

    before = F.lag("text").over(Window.partitionBy("id").orderBy("version"))
    return history.select("id", "version", "text", before.alias("before")).where("version > 1").mapInPandas(run, CHANGES)


def ad_text_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every text that a job ad had, with the days from which and to which it was in force."""
    return text_versions(ad_records(table(spark, folder, "ad_lines")))


def ad_text_changes(spark: SparkSession, folder: str) -> DataFrame:
    """What was changed in every edited job ad, word by word."""
    return text_changes(SharedTables(spark).store("history", ad_text_history(spark, folder)))
