"""Text writers: headerless tab-separated lines and keyword-bag lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def tsv_lines(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One ``line`` per row: the columns as text joined by tabs, NULL written as ''.

    Each field is coalesced to '' first, so a NULL never shifts later columns.
    """
    cols = columns or df.columns
    return df.select(F.concat_ws("\t", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in cols]).alias("line"))


def bag_text(words: Column | str) -> Column:
    """A bag as text: '{(w1),(w2),...}'; '()' for an empty word and '{}' for an empty bag."""
    col = F.col(words) if isinstance(words, str) else words
    return F.concat(
        F.lit("{"),
        F.array_join(F.transform(col, lambda w: F.concat(F.lit("("), F.coalesce(w, F.lit("")), F.lit(")"))), ","),
        F.lit("}"),
    )


def bag_lines(df: DataFrame, id_col: str = "id", words_col: str = "words") -> DataFrame:
    """Keyword-bag output lines: 'id<TAB>{(w1),(w2),...}', a NULL id written as ''."""
    return df.select(
        F.concat(F.coalesce(F.col(id_col), F.lit("")), F.lit("\t"), bag_text(words_col)).alias("line")
    )


def write_lines(lines: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write a one-column ``line`` frame as plain text part files, replacing earlier output."""
    lines.select("line").write.mode(mode).text(path)
