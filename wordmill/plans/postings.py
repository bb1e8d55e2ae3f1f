"""Job ads as postings: their whole current texts, and groups that advertise one vacancy."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wordmill.operators.components import connected_components
from wordmill.operators.shared_tables import SharedTables
from wordmill.plans.ad_analytics import near_duplicate_sets, word_sets
from wordmill.plans.keywords import id_word_counts
from wordmill.plans.tables import table

# A record starts with an ad id, alone on its line or in front of a comma.
RECORD_START = r"^[0-9A-Fa-f]{8}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{12}(,|\z)"
ID_LENGTH = 36


def ad_records(lines: DataFrame) -> DataFrame:
    """(id, file, line_no, text) of every record in raw export lines.

    A line that starts no record continues the one before it in its file; text before the
    first record and empty lines are dropped, and copies of a line count once. The text is
    everything behind the first comma, without the quotes around it. An export file is the
    unit that is put back together, so one file must fit a task.
    """
    once = lines.where("line <> ''").groupBy("file", "line_no").agg(F.any_value("line").alias("line"))
    start = F.when(F.col("line").rlike(RECORD_START), F.col("line_no"))
    latest = F.last(start, ignorenulls=True).over(Window.partitionBy("file").orderBy("line_no"))
    records = once.withColumn("start", latest).where("start is not null").groupBy("file", "start").agg(
        F.concat_ws("\n", F.sort_array(F.collect_list(F.struct("line_no", "line")))["line"]).alias("record")
    )
    comma = F.instr("record", ",")
    text = F.when(comma > 0, F.substr("record", comma + 1)).otherwise("")
    quoted = (F.length(text) >= 2) & text.startswith('"') & text.endswith('"')
    text = F.when(quoted, F.substr(text, F.lit(2), F.length(text) - 2)).otherwise(text)
    return records.select(F.left("record", F.lit(ID_LENGTH)).alias("id"), "file", F.col("start").alias("line_no"), text.alias("text"))


def current_ad_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The whole text of every job ad in its latest export, commas and line breaks included."""
    records = ad_records(table(spark, folder, "ad_lines"))
    latest = records.groupBy("id").agg(F.max(F.struct("file", "line_no", "text")).alias("r"))
    return latest.select("id", "r.file", "r.line_no", "r.text")


def vacancy_groups(spark: SparkSession, folder: str, threshold: float = 0.8) -> DataFrame:
    """Ads of the second board that are re-posts of one another, so each vacancy counts once.

    Ads with equal word sets are one class from the start, so an ad posted very often is
    compared once; classes are linked by similar sets, and links form groups.
    """
    tables = SharedTables(spark)
    counts = id_word_counts(table(spark, folder, "board_ad_lines"), table(spark, folder, "stop_words"))
    sets = tables.store("word_sets", word_sets(counts))
    classes = tables.store("classes", sets.groupBy("words").agg(F.min("id").alias("rep")))
    links = near_duplicate_sets(classes.select(F.col("rep").alias("id"), "words"), threshold)
    groups = connected_components(links, "id_a", "id_b")
    named = sets.join(classes, "words").join(groups, F.col("rep") == F.col("node"), "left")
    named = tables.store("named", named.select("id", F.coalesce("component", "rep").alias("vacancy")))
    return named.join(named.groupBy("vacancy").agg(F.count(F.lit(1)).alias("postings")), "vacancy").select("id", "vacancy", "postings")
