"""Near-duplicate documents: min-max hashing finds candidates, full sets confirm them.

Each document is the set of its word shingles. Under every hash function both the smallest
and the largest shingle are kept: each agrees between two documents with a probability equal
to their similarity, so one evaluation gives two signature values. Bands of the signature
bring similar documents together, and a link counts only when the complete sets confirm it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordmill.llm.batches import sliced, utf8_buffer
from wordmill.llm.words import SPACED, WordHasher, mix, random_words, shingle_set
from wordmill.operators.components import connected_components
from wordmill.operators.shared_tables import SharedTables
from wordmill.plans.tables import table

WORDS = 5
PERCENT = 75
# Two documents at 0.75 meet in a band of four values with probability 0.32, and miss all
# 32 bands with probability 5e-6.
BANDS = 32
BAND_VALUES = 4
BLOCK = 512  # documents
# Workers keep the memory they once took, so texts are read in small slices.
SLICE_BYTES = 512 << 10
BROADCAST_IDS = 2_000_000  # 8 bytes each


def min_max_bands(shingles: np.ndarray, functions: np.ndarray) -> np.ndarray:
    """Band keys of one non-empty set: the least and greatest value under every function."""
    least = np.full(len(functions), np.iinfo(np.uint64).max, np.uint64)
    most = np.zeros(len(functions), np.uint64)
    for at in range(0, len(shingles), 4096):
        hashed = functions[:, None] * shingles[None, at : at + 4096]
        np.minimum(least, hashed.min(axis=1), out=least)
        np.maximum(most, hashed.max(axis=1), out=most)
    values = np.stack([least, most], axis=1).reshape(BANDS, BAND_VALUES)
    salt = random_words(BANDS * BAND_VALUES, 3).reshape(BANDS, BAND_VALUES) | np.uint64(1)
    return mix((mix(values) * salt).sum(axis=1, dtype=np.uint64))


def set_sketches(docs: DataFrame, words: int = WORDS) -> DataFrame:
    """(id, n, a, b, bands) for each (id, text) row: the size of its shingle set, 128 bits
    that equal sets share, and the band keys. A text without words has no bands."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher(SPACED)
        functions = random_words(BANDS * BAND_VALUES // 2, 5) | np.uint64(1)
        for batch in sliced(batches, "text", SLICE_BYTES):
            hashes, first = hasher.words(*utf8_buffer(batch.column("text")))
            sets = [shingle_set(hashes[a:b], words) for a, b in zip(first, first[1:])]
            n = np.array([len(s) for s in sets], np.int64)
            sums = [np.array([mix(s ^ seed).sum(dtype=np.uint64) for s in sets], np.uint64) for seed in random_words(2, 9)]
            bands = [min_max_bands(s, functions) for s in sets if len(s)]
            flat = np.concatenate([np.zeros(0, np.uint64), *bands]).view(np.int64)
            ends = np.concatenate([[0], np.cumsum((n > 0) * BANDS)]).astype(np.int32)
            columns = [batch.column("id"), n, *(s.view(np.int64) for s in sums), pa.ListArray.from_arrays(ends, flat)]
            yield pa.RecordBatch.from_arrays([pa.array(c) if isinstance(c, np.ndarray) else c for c in columns], ["id", "n", "a", "b", "bands"])

    return docs.mapInArrow(run, "id long, n long, a long, b long, bands array<long>")


def confirmed(pairs: DataFrame, docs: DataFrame, words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """The (x, y) pairs whose complete shingle sets are similar enough.

    Pairs are independent rows, so those of a document with very many partners are split
    over tasks.
    """
    texts = docs.select(F.col("id").alias("_id"), "text")
    both = pairs.join(texts, F.col("y") == F.col("_id")).select("x", "y", F.col("text").alias("other"))
    both = both.join(texts, F.col("x") == F.col("_id")).select("x", "y", "text", "other")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher(SPACED)
        last: tuple[int | None, np.ndarray | None] = (None, None)
        for batch in sliced(sliced(batches, "text", SLICE_BYTES), "other", SLICE_BYTES):
            words_x, words_y = (hasher.words(*utf8_buffer(batch.column(c))) for c in ("text", "other"))
            keep = np.zeros(batch.num_rows, bool)
            for i, x in enumerate(batch.column("x").to_pylist()):
                if x != last[0]:
                    last = x, shingle_set(words_x[0][words_x[1][i] : words_x[1][i + 1]], words)
                one, two = last[1], shingle_set(words_y[0][words_y[1][i] : words_y[1][i + 1]], words)
                shared = len(np.intersect1d(one, two, assume_unique=True))
                keep[i] = shared > 0 and 100 * shared >= percent * (len(one) + len(two) - shared)
            yield batch.select(["x", "y"]).filter(pa.array(keep))

    return both.mapInArrow(run, "x long, y long")


def links_within(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that join all documents connected within one block, from exact set sizes.

    Shingles become columns of 0 and 1, so products of the rows count what documents share.
    """
    sizes = np.array([len(s) for s in sets])
    row = np.repeat(np.arange(len(sets)), sizes)
    values, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    # Only shingles of two documents or more can be shared.
    number = np.cumsum(count > 1) - 1
    row, column = row[count[column] > 1], number[column[count[column] > 1]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    shared = np.zeros((len(sets), len(sets)), np.float32)
    for at in range(0, int((count > 1).sum()), 4096):
        low, high = np.searchsorted(column, [at, at + 4096])
        part = np.zeros((len(sets), 4096), np.float32)
        part[row[low:high], column[low:high] - at] = 1
        shared += part @ part.T
    linked = (shared > 0) & (100 * shared >= percent * (sizes[:, None] + sizes - shared))
    group, links = np.arange(len(sets)), []
    for i, j in np.argwhere(np.triu(linked, 1)):
        if group[i] != group[j]:
            group[group == group[j]] = group[i]
            links.append((int(i), int(j)))
    return links


def links_in_families(families: DataFrame, texts: DataFrame, words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """(x, y) links that connect what is connected within each family.

    ``families`` has (id, family). A large family is dealt into blocks and every pair of
    blocks is compared in a task of its own, so no task holds more than two blocks.
    """
    sizes = families.groupBy("family").agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias("blocks"))
    own = F.pmod(F.xxhash64("id"), F.col("blocks"))
    dealt = families.join(sizes, "family").select("family", "id", own.alias("own"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("other"))
    dealt = dealt.select("family", "id", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))
    rows = dealt.join(texts, "id").select("family", "i", "j", "id", "text")

    def run(group: pa.Table) -> pa.Table:
        hasher = WordHasher(SPACED)
        ids, sets = group.column("id").to_numpy(), []
        for batch in sliced(group.to_batches(), "text", SLICE_BYTES):
            hashes, first = hasher.words(*utf8_buffer(batch.column("text")))
            sets += [shingle_set(hashes[a:b], words) for a, b in zip(first, first[1:])]
        found = np.array(links_within(sets, percent), np.int64).reshape(-1, 2)
        return pa.table({"x": ids[found[:, 0]], "y": ids[found[:, 1]]})

    return rows.groupBy("family", "i", "j").applyInArrow(run, "x long, y long")


def near_duplicate_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = WORDS, percent: int = PERCENT
) -> DataFrame:
    """(id_col, n_shingles, component_id, kept) for every row of ``docs``.

    Documents are linked when their sets of ``words``-word shingles reach ``percent`` per
    cent similarity; ``component_id`` is the smallest id reachable over links, the own id
    included, and ``kept`` marks the one document of each group that stays. A text with
    fewer words is one shingle; a null or blank text is linked with nothing. Repeated rows
    are linked with each other and each give a row. A row without an id is compared with
    nothing: its ``component_id`` is null and it is kept. Other columns are ignored.
    """
    tables = SharedTables(docs.sparkSession)
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    sketches = tables.store("sketches", set_sketches(texts, words))

    # Equal sets form one class, and only its smallest document takes part in the search.
    linkable = sketches.where("n > 0 and id is not null")
    classes = linkable.groupBy("n", "a", "b").agg(F.min("id").alias("rep"))
    members = tables.store("members", linkable.join(classes, ["n", "a", "b"]).select("id", "rep", "n", F.when(F.col("id") == F.col("rep"), F.col("bands")).alias("bands")))
    reps = members.select("id", F.explode(F.array_distinct("bands")).alias("band"))
    shared = reps.groupBy("band").agg(F.min("id").alias("lead"), F.count(F.lit(1)).alias("size")).where("size > 1")
    buckets = tables.store("buckets", reps.join(shared, "band").select("band", "id", "lead", "size"))

    # From here on only the texts of documents that share a bucket matter.
    candidates = tables.store("candidates", buckets.select("id").distinct())
    side = F.broadcast(candidates) if candidates.count() <= BROADCAST_IDS else candidates
    texts = tables.store("texts", texts.join(side, "id", "left_semi").dropDuplicates(["id"]))

    # The smallest document of each bucket meets all others there, so the pairs grow in
    # proportion to the rows whatever a bucket's size.
    stars = buckets.where("id <> lead").select(F.col("lead").alias("x"), F.col("id").alias("y")).distinct()
    found = tables.store("found", confirmed(stars, texts, words, percent))

    # Buckets whose other documents did not all join one leader may hide links between these.
    # Their documents are compared in families that hold each of them once.
    joined = found.groupBy(F.col("y").alias("node")).agg(F.min("x").alias("leader"))
    rest = buckets.where("size > 2 and id <> lead").join(joined, F.col("id") == F.col("node"), "left")
    rest = rest.select("band", "id", F.coalesce("leader", "id").alias("leader"))
    apart = rest.groupBy("band").agg(F.min("id").alias("first"), F.min("leader").alias("low"), F.max("leader").alias("high")).where("low <> high")
    chains = tables.store("chains", rest.join(apart, "band").select("id", "first").distinct())
    families = connected_components(chains, "id", "first").select(F.col("node").alias("id"), F.col("component").alias("family"))
    links = found.union(links_in_families(families, texts, words, percent))
    groups = tables.store("all_groups", connected_components(links, "x", "y"))

    component = members.select("id", "rep").distinct().join(groups, F.col("rep") == F.col("node"), "left")
    component = component.select(F.col("id").alias("_id"), F.coalesce("component", "rep").alias("component"))
    component = component.groupBy("_id").agg(F.min("component").alias("component"))
    rows = sketches.select("id", "n").join(component, F.col("id") == F.col("_id"), "left")
    component_id = F.coalesce("component", "id")
    return rows.select(
        F.col("id").alias(id_col),
        F.col("n").alias("n_shingles"),
        component_id.alias("component_id"),
        F.coalesce(component_id == F.col("id"), F.lit(True)).alias("kept"),
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document, and whether it is the one that stays."""
    return near_duplicate_groups(table(spark, folder, "documents"))
