"""Preparing documents for training, stage by stage.

Each stage takes the documents its predecessor kept and returns those it keeps, with the
same columns; the last one returns encoded documents. ``run`` chains them over stored
tables, so a stage that fails can be repeated alone.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordmill.llm.decontamination import benchmark_passages
from wordmill.llm.near_duplicates import near_duplicate_groups
from wordmill.llm.pieces import MODEL_FILE, encode_pieces
from wordmill.llm.quality import judge_documents
from wordmill.llm.site_lines import drop_site_lines
from wordmill.operators.shared_tables import SharedTables
from wordmill.plans.tables import table


def drop_poor_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are neither of low quality nor toxic, judged with the folder's labels.

    Repeated rows and rows without an id are judged like others; an empty text is judged by
    its site.
    """
    judged = judge_documents(docs, table(spark, sf_dir, "labels"))
    return judged.where(~F.col("rejected")).select(docs.columns)


def drop_boilerplate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the lines that their source repeats on many pages.

    ``n_chars`` follows the text. A document of boilerplate alone stays with an empty text.
    """
    cleaned = drop_site_lines(docs)
    if "n_chars" in docs.columns:
        cleaned = cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return cleaned.select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates: the one with the smallest id.

    Documents without words or without an id are in no group and stay; rows that repeat the
    id of a document that stays, stay with it.
    """
    gone = near_duplicate_groups(docs).where(~F.col("kept")).select("doc_id")
    return docs.join(gone, "doc_id", "left_anti").select(docs.columns)


def drop_contaminated_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without any passage of the benchmark; rows without an id are searched too."""
    rows = docs.select(F.struct(*docs.columns).alias("row"), "text")
    found = benchmark_passages(rows, table(spark, sf_dir, "benchmark"), id_col="row")
    return found.where(F.size("hits") == 0).select("row.*")


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """(doc_id, ids, piece_ends, decoded): every text as piece ids, and decoded again."""
    return encode_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE))


STAGES = [
    ("quality", drop_poor_documents),
    ("site lines", drop_boilerplate_lines),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated_documents),
    ("encoding", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents; each result is stored and read again."""
    tables = SharedTables(spark)
    docs = table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        docs = tables.store(f"stage{number}", stage(spark, docs, sf_dir))
    return docs
