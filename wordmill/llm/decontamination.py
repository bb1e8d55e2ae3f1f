"""Finding benchmark passages in documents with a prefix-filtered containment join.

A benchmark item is cut into windows of consecutive words. A document holds a window only
if it holds the window's rarest word, so that one word is the whole necessary prefix: it is
joined first, its position fixes where the window would start, windows that would begin or
end outside the document are dropped, and the rest are compared word by word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordmill.llm.batches import sliced, utf8_buffer
from wordmill.llm.words import ALPHANUMERIC, WordHasher
from wordmill.operators.shared_tables import SharedTables
from wordmill.plans.tables import table

WINDOW = 10
# Items travel to the tasks in blocks of about this many characters (some 100 MB of windows);
# every block meets every document, so the number of items has no limit.
BLOCK_CHARS = 4_000_000
BLOCKS_IN_A_ROW = 3
SLICE_BYTES = 512 << 10


class RareKeys:
    """Looks up word hashes among sorted keys; a bitmap rules out most words first."""

    def __init__(self, keys: np.ndarray):
        self.keys = keys
        self.maybe = np.zeros(1 << 20, bool)
        self.maybe[keys >> np.uint64(44)] = True

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions of hashes that are keys, and which key each is."""
        at = np.flatnonzero(self.maybe[hashes >> np.uint64(44)])
        if not len(at) or not len(self.keys):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        key = np.searchsorted(self.keys, hashes[at])
        same = self.keys[np.minimum(key, len(self.keys) - 1)] == hashes[at]
        return at[same], key[same]


class ItemWindows:
    """The windows of a block of items, ordered by their rarest word."""

    def __init__(self, texts: list[str], window: int):
        column = pa.array(texts, pa.string())
        hashes, first = WordHasher(ALPHANUMERIC).words(*utf8_buffer(column))
        self.window = window
        sizes = np.diff(first)
        counts = np.where(sizes > 0, np.maximum(sizes - window + 1, 1), 0)
        self.item = np.repeat(np.arange(len(texts)), counts)
        within = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        start = first[:-1][self.item] + within
        self.length = np.minimum(sizes[self.item], window)
        places = np.minimum(start[:, None] + np.arange(window), max(len(hashes) - 1, 0))
        self.words = hashes[places] if len(start) else np.zeros((0, window), np.uint64)
        self.vocabulary = np.unique(hashes)

    def order_by_rarity(self, counts: np.ndarray) -> None:
        """Choose each window's rarest word, given how often documents use the vocabulary."""
        seen = counts[np.searchsorted(self.vocabulary, self.words)] if len(self.words) else np.zeros(self.words.shape)
        seen = np.where(np.arange(self.window) < self.length[:, None], seen, np.inf)
        offset = seen.argmin(axis=1) if len(seen) else np.zeros(0, np.int64)
        rare = self.words[np.arange(len(offset)), offset]
        order = np.argsort(rare, kind="stable")
        self.item, self.length, self.words, self.offset = self.item[order], self.length[order], self.words[order], offset[order]
        keys, self.first = np.unique(rare[order], return_index=True)
        self.first = np.append(self.first, len(order))
        self.rare = RareKeys(keys)

    def search(self, hashes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, length and item of every window that the rows of words hold."""
        at, key = self.rare.find(hashes)
        found = [(np.zeros(0, np.int64),) * 3]
        for some in range(0, len(at), 1 << 14):
            place, k = at[some : some + (1 << 14)], key[some : some + (1 << 14)]
            counts = self.first[k + 1] - self.first[k]
            place = np.repeat(place, counts)
            which = np.repeat(self.first[k] - np.cumsum(counts) + counts, counts) + np.arange(len(place))
            row = np.searchsorted(first, place, side="right") - 1
            start, length = place - self.offset[which], self.length[which]
            fits = (start >= first[row]) & (start + length <= first[row + 1])
            start, length, which = start[fits], length[fits], which[fits]
            same = np.ones(len(start), bool)
            for k in range(self.window):
                same &= (k >= length) | (hashes[np.minimum(start + k, len(hashes) - 1)] == self.words[which, k])
            found.append((start[same], length[same], self.item[which[same]]))
        return tuple(np.concatenate(parts) for parts in zip(*found))


def _count_words(docs: DataFrame, vocabulary: np.ndarray) -> np.ndarray:
    """How often all documents together use each word of ``vocabulary``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, keys, total = WordHasher(ALPHANUMERIC), RareKeys(vocabulary), np.zeros(len(vocabulary), np.int64)
        for batch in sliced(batches, "text", SLICE_BYTES):
            _, key = keys.find(hasher.words(*utf8_buffer(batch.column("text")))[0])
            total += np.bincount(key, minlength=len(total))
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["word", "n"])

    counts = np.zeros(len(vocabulary))
    for word, n in docs.select("text").mapInArrow(run, "word long, n long").groupBy("word").agg(F.sum("n")).toLocalIterator():
        counts[word] = n
    return counts


def _search_block(rows: DataFrame, windows: ItemWindows, ids: np.ndarray) -> DataFrame:
    """Add one block's hits to (…, text, n_words, hits, items)."""
    shared = rows.sparkSession.sparkContext.broadcast((windows, ids))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows, ids = shared.value
        hasher = WordHasher(ALPHANUMERIC)
        for batch in sliced(batches, "text", SLICE_BYTES):
            hashes, first = hasher.words(*utf8_buffer(batch.column("text")))
            start, length, item = windows.search(hashes, first)
            edges = np.zeros(len(hashes) + 1, np.int64)
            np.add.at(edges, start, 1)
            np.add.at(edges, start + length, -1)
            hit = np.cumsum(edges)[:-1] > 0
            hits, items = batch.column("hits").to_pylist(), batch.column("items").to_pylist()
            row = np.searchsorted(first, start, side="right") - 1
            for r in np.unique(row):
                own = np.flatnonzero(hit[first[r] : first[r + 1]]).tolist()
                hits[r] = sorted({*hits[r], *own}) if hits[r] else own
                items[r] = sorted({*items[r], *ids[item[row == r]]})
            columns = {name: batch.column(name) for name in batch.schema.names}
            columns |= {"n_words": pa.array(np.diff(first)), "hits": pa.array(hits, pa.list_(pa.int32())), "items": pa.array(items, pa.list_(pa.string()))}
            yield pa.RecordBatch.from_pydict(columns)

    return rows.mapInArrow(run, rows.schema)


def benchmark_passages(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, id_col: str = "doc_id", item_col: str = "item_id"
) -> DataFrame:
    """Where the documents hold benchmark passages.

    Returns (id_col, n_words, hits, items) for every row of ``docs``: its number of words,
    the positions of words inside any ``window`` consecutive words of an item, and the
    sorted ids (as strings) of those items. An item of fewer words is one window; an item
    without words or id matches nothing. A null or empty text has no words. Rows with equal
    or null document ids each give a row; other columns of both tables are ignored.
    """
    tables = SharedTables(docs.sparkSession)
    rows = docs.select(
        F.col(id_col).alias("id"),
        F.coalesce("text", F.lit("")).alias("text"),
        F.lit(0).cast("long").alias("n_words"),
        F.array().cast("array<int>").alias("hits"),
        F.array().cast("array<string>").alias("items"),
    )
    items = benchmark.select(F.col(item_col).cast("string").alias("item"), "text").dropna().distinct()
    blocks = 1 + (items.agg(F.sum(F.length("text"))).first()[0] or 0) // BLOCK_CHARS
    dealt = items.withColumn("block", F.pmod(F.xxhash64("item", "text"), F.lit(blocks)))
    for block in range(blocks):
        own = dealt.where(F.col("block") == block).select("item", "text").collect()
        windows = ItemWindows([r.text for r in own], window)
        windows.order_by_rarity(_count_words(rows, windows.vocabulary))
        rows = _search_block(rows, windows, np.array([r.item for r in own], object))
        if block % BLOCKS_IN_A_ROW == BLOCKS_IN_A_ROW - 1:
            rows = tables.store(f"searched{block}", rows)
    return rows.select(F.col("id").alias(id_col), "n_words", "hits", "items")


def contamination_report(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Per document the number of words in benchmark passages and a digest of the items."""
    return benchmark_passages(docs, benchmark).select(
        "doc_id",
        "n_words",
        F.size("hits").cast("long").alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        (F.size("hits") > 0).alias("contaminated"),
    )


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document stands in the benchmark."""
    return contamination_report(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
