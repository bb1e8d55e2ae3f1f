"""Spelling correction by nearest dictionary entry: a similarity join run on Spark.

Work is done once per distinct word, never per occurrence. Numbers and dictionary words
are kept as they are; every other word is replaced by the entry at the least edit
distance (insert, delete or substitute one character, cost 1 each), ties going to the
lowest entry in code-point order.

The nearest-entry search is exact and runs in two passes:

1. Distance 1, as an equi-join. Two strings are at distance at most 1 exactly when one
   equals the other or one of its one-character deletions, or both share a deletion.
   Joining words and entries on {itself} ∪ {one-character deletions} and checking the
   candidates with ``levenshtein`` finds every entry at distance 1, so a word with a
   match here is finished.
2. Everything else is compared with the entries whose letters and length allow it, by a
   vectorized bit-parallel kernel. Tasks take a bounded number of words, and the dictionary
   travels to them in blocks of bounded size (one, for a usual dictionary).
"""

from __future__ import annotations

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordmill.functions.text import is_number
from wordmill.operators import edit_distance
from wordmill.operators.shared_tables import SharedTables

# The kernel runs in Python workers, which need not have this package installed: ship
# its module with the function instead of importing it there by name.
cloudpickle.register_pickle_by_value(edit_distance)

WORDS_PER_TASK = 2_000
ENTRIES_PER_BLOCK = 200_000
NEAREST_SCHEMA = "word string, match string, distance int"


def deletions(word: Column) -> Column:
    """All strings obtained by deleting one character of ``word`` (empty for '')."""
    n = F.length(word)
    return F.when(
        n > 0,
        F.transform(F.sequence(F.lit(1), n), lambda i: F.concat(F.left(word, i - 1), F.substr(word, i + 1))),
    ).otherwise(F.array().cast("array<string>"))


def _one_edit_keys(word: Column) -> Column:
    return F.array_distinct(F.array_union(F.array(word), deletions(word)))


def nearest_entries(words: DataFrame, dictionary: DataFrame, words_per_task: int = WORDS_PER_TASK, lowest: bool = True) -> DataFrame:
    """For every distinct ``word`` of ``words``: the closest ``match`` in ``dictionary``
    (column ``word``) and its ``distance``. An empty dictionary gives '' and NULL. Of several
    closest entries the lowest is taken, or any if ``lowest`` is false, which is faster."""
    tables = SharedTables(words.sparkSession)
    vocab = tables.store("vocabulary", words.select("word").where(F.col("word").isNotNull()).distinct())
    entries = dictionary.select(F.col("word").alias("match")).where(F.col("match").isNotNull()).distinct()

    # Pass 1: every entry at distance <= 1, through shared one-deletion keys.
    word_keys = vocab.select("word", F.explode(_one_edit_keys(F.col("word"))).alias("key"))
    entry_keys = entries.select("match", F.explode(_one_edit_keys(F.col("match"))).alias("key"))
    close = (
        word_keys.join(entry_keys, "key")
        .select("word", "match", F.levenshtein("word", "match", 1).alias("distance"))
        .where(F.col("distance") >= 0)
        .groupBy("word")
        .agg(F.min(F.struct("distance", "match")).alias("best"))
        .select("word", F.col("best.match").alias("match"), F.col("best.distance").alias("distance"))
    )
    close = tables.store("close", close)

    # Pass 2: the remaining words against one block of the dictionary after the other.
    rest = tables.store("rest", vocab.join(close.select("word"), "word", "left_anti"))
    tasks = 1 + rest.count() // words_per_task
    rest = rest.repartitionByRange(tasks, "word")
    blocks = 1 + entries.count() // ENTRIES_PER_BLOCK
    found = None
    for block in range(blocks):
        own = [r.match for r in entries.where(F.pmod(F.xxhash64("match"), F.lit(blocks)) == block).collect()]
        part = rest.mapInPandas(edit_distance.nearest_to(own, lowest), NEAREST_SCHEMA)
        found = part if found is None else found.unionByName(part)
    if blocks > 1:
        found = found.where("distance is not null").groupBy("word").agg(F.min(F.struct("distance", "match")).alias("best")).select("word", "best.match", "best.distance")
    return close.unionByName(found)


def classify_words(vocab: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Add ``kind``: 'empty' for the empty word (a stem can be empty), 'number' for
    numbers, else 'known' for exact dictionary entries, else 'unknown'. ``dictionary``
    holds whole-line entries in column ``word``."""
    known = dictionary.select("word").distinct().withColumn("_known", F.lit(True))
    return vocab.join(known, "word", "left").select(
        *vocab.columns,
        F.when(F.col("word") == "", "empty").when(is_number("word"), "number").when(F.col("_known"), "known")
        .otherwise("unknown").alias("kind"),
    )


def correct_words(vocab: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Correction of every distinct ``word``: ``corrected``, the ``rule`` applied
    ('empty', 'number', 'known' or 'nearest') and ``distance`` (0 unless nearest).
    The empty word stays empty."""
    kinds = classify_words(vocab.select("word").distinct(), dictionary)
    kinds = SharedTables(vocab.sparkSession).store("kinds", kinds)
    unknown = kinds.where(F.col("kind") == "unknown").select("word")
    nearest = nearest_entries(unknown, dictionary)
    kept = kinds.where(F.col("kind") != "unknown").select(
        "word", F.col("word").alias("corrected"), F.col("kind").alias("rule"), F.lit(0).alias("distance")
    )
    fixed = nearest.select(
        "word", F.col("match").alias("corrected"), F.lit("nearest").alias("rule"), F.col("distance")
    )
    return kept.unionByName(fixed)
