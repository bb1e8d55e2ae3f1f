"""Removing the boilerplate lines of each site.

Menus, slogans and notices stand on a large share of a site's pages, and article lines
do not. For every host, the number of pages that hold a line is divided by the host's
number of pages, and lines above a ratio are taken out of that host's pages.

An article that a host stores very often would pass that ratio too. Pages therefore only
count as evidence if they have text of their own: some of what remains without the frequent
lines must not be a slightly changed version of such a line. Copies have none, however many
there are, while a page of twenty menu lines and one sentence has.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordmill.llm.batches import sliced, utf8_buffer
from wordmill.llm.words import SPACED, WordHasher, mix, random_words, runs
from wordmill.operators.shared_tables import SharedTables
from wordmill.plans.tables import table

BROADCAST_LINES = 200_000  # about 50 bytes each
SLICE_BYTES = 512 << 10
EDGES = " \t\n\v\f\r\xa0"
WORDS = 3  # in a shingle of a line
SKETCH = 6  # least shingles under different hashes; changed lines keep some of them
LINES = "array<struct<key: binary, sketch: array<long>>>"


def _key(line: str) -> bytes:
    return blake2b(line.encode(), digest_size=16).digest()


class LineSketcher:
    """Signs lines so that versions which differ in a few words share a value."""

    def __init__(self) -> None:
        self.hasher = WordHasher(SPACED)
        self.factors = random_words(SKETCH, 23) | np.uint64(1)

    def sketches(self, lines: list[str]) -> np.ndarray:
        """A row of SKETCH values for each line; a line of few words only equals itself."""
        raw, offsets = utf8_buffer(pa.array(lines, pa.string()))
        hashes, first = self.hasher.words(raw, offsets)
        size = np.diff(first)
        # Shingles that reach into the next line belong to none.
        parts = runs(hashes, WORDS)
        out = np.zeros((len(lines), SKETCH), np.uint64)
        long = np.flatnonzero(size >= WORDS)
        if len(long):
            line = np.repeat(np.arange(len(lines)), size)[: len(parts)]
            inside = np.arange(len(parts)) + WORDS <= first[1:][line]
            parts, line = parts[inside], line[inside]
            begins = np.searchsorted(line, long)
            for k, factor in enumerate(self.factors):
                out[long, k] = np.minimum.reduceat(mix(parts * factor), begins)
        for k in np.flatnonzero(size < WORDS):
            out[k] = np.frombuffer(blake2b(lines[k].encode(), digest_size=8 * SKETCH).digest(), np.uint64)
        return out.view(np.int64)


def page_lines(text: str | None) -> set[str]:
    """The distinct lines of a text without outer white space and without blank ones."""
    found = {line.strip(EDGES) for line in text.split("\n")} if text else set()
    found.discard("")
    return found


def _counts_batch(counts: Counter, sketcher: LineSketcher) -> pa.RecordBatch:
    """Rows (host, key, sketch, n) of counted (host, line) pairs; line '' stands for all pages."""
    lines = [line for _, line in counts]
    sketch = pa.FixedSizeListArray.from_arrays(pa.array(sketcher.sketches(lines).ravel()), SKETCH).cast(pa.list_(pa.int64()))
    columns = [pa.array([host for host, _ in counts], pa.string()), pa.array([_key(line) if line else b"" for line in lines], pa.binary()), sketch, pa.array(list(counts.values()), pa.int64())]
    return pa.RecordBatch.from_arrays(columns, ["host", "key", "sketch", "n"])


def _counted(pages: DataFrame, evidence: Callable[[Iterator[pa.RecordBatch]], Iterator[Counter]]) -> DataFrame:
    """(host, key, sketch, n) sums of the counts that ``evidence`` makes of each slice."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sketcher = LineSketcher()
        for counts in evidence(batches):
            if counts:
                yield _counts_batch(counts, sketcher)

    rows = pages.mapInArrow(run, "host string, key binary, sketch array<long>, n long")
    return rows.groupBy("host", "key").agg(F.sum("n").alias("n"), F.first("sketch").alias("sketch"))


def _all_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[Counter]:
    for batch in sliced(batches, "text", SLICE_BYTES):
        counts: Counter = Counter()
        for host, text in zip(batch.column("host").to_pylist(), batch.column("text").to_pylist()):
            counts[host, ""] += 1
            counts.update((host, line) for line in page_lines(text))
        yield counts


class HostLines(dict):
    """Per host the keys of its lines and all their sketch values, read from the first row of
    the host that a slice of a task has."""

    def read(self, host: str, lines: pa.Scalar) -> tuple[frozenset[bytes], frozenset[int]]:
        if host not in self:
            given = lines.as_py() or []
            self[host] = frozenset(x["key"] for x in given), frozenset(v for x in given for v in x["sketch"])
        return self[host]


def _pages_with_own_text(batches: Iterator[pa.RecordBatch]) -> Iterator[Counter]:
    """Counts of the frequent lines on pages that have text besides these and their versions."""
    sketcher = LineSketcher()
    for batch in sliced(batches, "text", SLICE_BYTES):
        counts, known = Counter(), HostLines()
        pages, rest = [], []
        for i, (host, text) in enumerate(zip(batch.column("host").to_pylist(), batch.column("text").to_pylist())):
            keys, _ = known.read(host, batch.column("lines")[i])
            found = page_lines(text)
            frequent = {line for line in found if _key(line) in keys}
            pages.append((host, frequent, len(found) - len(frequent)))
            rest += found - frequent
        sketches = iter(sketcher.sketches(rest).tolist())
        for host, frequent, others in pages:
            versions = sum(not known[host][1].isdisjoint(next(sketches)) for _ in range(others))
            if others > 2 * versions or not frequent:
                counts[host, ""] += 1
                counts.update((host, line) for line in frequent)
        yield counts


def _above(counts: DataFrame, ratio: float, min_pages: int) -> DataFrame:
    """(host, lines): lines on more than ``ratio`` of the counted pages and on ``min_pages``."""
    totals = counts.where(F.length("key") == 0).select("host", F.col("n").alias("total"))
    above = counts.where((F.length("key") > 0) & (F.col("n") >= min_pages)).join(totals, "host").where(F.col("n") > ratio * F.col("total"))
    return above.groupBy("host").agg(F.collect_list(F.struct("key", "sketch")).alias("lines"))


def _beside(rows: DataFrame, lines: DataFrame, how: str) -> DataFrame:
    """``rows`` joined with their host's lines. Texts need not move while the table of lines
    is small; beyond that both sides are shuffled by host, and adaptive execution splits the
    pages of a host that is too large."""
    count = lines.agg(F.sum(F.size("lines"))).first()[0] or 0
    return rows.join(F.broadcast(lines) if count <= BROADCAST_LINES else lines.hint("shuffle_hash"), "host", how)


def boilerplate_lines(pages: DataFrame, ratio: float, min_pages: int) -> DataFrame:
    """(host, lines) for (host, text) pages: each host's boilerplate, as keys and sketches.

    A line counts once for each page. As the shares of one host sum to its average number of
    lines, it has at most that average divided by ``ratio`` such lines, however many pages
    it has.
    """
    tables = SharedTables(pages.sparkSession)
    pages = pages.where("host is not null")
    frequent = tables.store("frequent", _above(tables.store("counts", _counted(pages, _all_pages)), ratio, min_pages))
    evidence = tables.store("evidence", _counted(_beside(pages, frequent, "inner"), _pages_with_own_text))
    tables.drop("counts")
    return tables.store("boilerplate", _above(evidence, ratio, min_pages))


def drop_site_lines(
    docs: DataFrame, ratio: float = 0.08, min_pages: int = 5, host_col: str = "source", text_col: str = "text"
) -> DataFrame:
    """``docs`` without the boilerplate lines of each host, and how many each text lost.

    Returns the columns of ``docs`` with the cleaned ``text_col``, and ``lines_removed``
    (which takes the place of a column of that name). A line is boilerplate if it stands on
    ``min_pages`` pages of the host and on more than ``ratio`` of them, both among all pages
    and among those with text of their own. Every row stays, repeated rows too; a text of
    boilerplate alone becomes empty, a null text stays null, and rows without a host keep
    their text. Lines are compared without outer white space and split at line feeds.
    """
    host = F.col(host_col).cast("string").alias("host")
    lines = boilerplate_lines(docs.select(host, F.col(text_col).alias("text")), ratio, min_pages)
    others = [c for c in docs.columns if c not in (text_col, "lines_removed")]
    rows = docs.select(F.struct(*others).alias("row"), host, F.col(text_col).alias("text"))
    rows = _beside(rows, lines, "left").select("row", "host", "text", "lines")

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches, "text", SLICE_BYTES):
            known = HostLines()
            texts, removed = batch.column("text").to_pylist(), np.zeros(batch.num_rows, np.int32)
            for i, host in enumerate(batch.column("host").to_pylist()):
                if host is None or not texts[i]:
                    continue
                keys, _ = known.read(host, batch.column("lines")[i])
                if keys:
                    parts = texts[i].split("\n")
                    kept = [p for p in parts if _key(p.strip(EDGES)) not in keys]
                    removed[i] = len(parts) - len(kept)
                    texts[i] = "\n".join(kept)
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(texts, pa.string()), pa.array(removed)], ["row", "text", "lines_removed"])

    cleaned = rows.mapInArrow(clean, rows.select("row", "text", F.lit(0).alias("lines_removed")).schema)
    columns = [F.col("text").alias(c) if c == text_col else F.col("row")[c].alias(c) for c in docs.columns if c != "lines_removed"]
    return cleaned.select(*columns, "lines_removed")


def documents_without_site_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text without the lines that its source repeats on many pages."""
    cleaned = drop_site_lines(table(spark, folder, "documents"))
    return cleaned.select("doc_id", "source", "text", "lines_removed")
