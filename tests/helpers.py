"""Builders for small hand-made input tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def line_table(spark: SparkSession, lines: list[str], file: str = "f.txt") -> DataFrame:
    """A line table (file, line_no, line) holding ``lines`` in order."""
    return spark.createDataFrame([(file, i + 1, s) for i, s in enumerate(lines)], "file string, line_no bigint, line string")


def word_table(spark: SparkSession, words: list[str]) -> DataFrame:
    """A list table: one ``line`` per entry."""
    return spark.createDataFrame([(w,) for w in words], "line string")


def write_tables(folder: str, **tables: DataFrame) -> str:
    """Store each frame as ``<folder>/<name>.parquet`` and return the folder."""
    for name, df in tables.items():
        df.write.mode("overwrite").parquet(os.path.join(folder, f"{name}.parquet"))
    return folder
