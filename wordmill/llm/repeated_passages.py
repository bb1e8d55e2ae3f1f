"""Removing passages that an earlier document already holds, with partial suffix arrays.

Two suffixes start with the same passage exactly when they are neighbours in sorted order,
so sorting suffixes to the depth of the passage length finds every repeat. The sort is
deep-shallow: a multikey quicksort compares eight bytes at a time to a shallow depth, and
groups that still agree are ordered by blind tries, which look only at the bytes where
their members branch.

One sort over all text would need all of it in one place. Every passage therefore names a
key, the least hash of the short strings inside it. Equal passages have equal keys wherever
they stand, so suffixes can be sorted key by key in independent tasks, and keys that only
one document has need no sorting at all.

A stock phrase gives one key to very many documents, each with other words around it. The
passages of such common keys are dealt singly, by a hash of their bytes, so that no task
grows with the number of documents that use the phrase.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordmill.llm.batches import sliced, utf8_buffer
from wordmill.llm.words import mix, random_words
from wordmill.operators.shared_tables import SharedTables
from wordmill.plans.tables import table

PASSAGE = 50  # bytes
SEED = 24  # bytes of the strings that give a passage its key
SHALLOW = 24  # bytes ordered by quicksort
SLICE_BYTES = 2 << 20  # text that a task handles at once
KEY_BYTES = 16 << 20  # text whose keys meet in one task
SORT_BYTES = 2 << 20  # text whose suffixes are sorted in one task
COMMON = 4096  # documents from which on a key is common
COMMON_KEYS = 1 << 20  # the most common keys, which every task knows; others stay whole
REMEMBERED = 1 << 20  # passages of common keys that a task remembers at once
REPEATS = "doc long, starts array<int>, ends array<int>"


def _words_at(text: np.ndarray, order: str) -> np.ndarray:
    """The eight bytes at every place of ``text`` as one number, without copying."""
    return np.ndarray((max(len(text) - 7, 0),), f"{order}u8", text.tobytes() if not text.flags.c_contiguous else text, strides=(1,))


class Runs:
    """The passages of a slice of texts, as runs of neighbours that share a key."""

    def __init__(self, raw: np.ndarray, offsets: np.ndarray):
        span = PASSAGE - SEED + 1
        count = len(raw) - PASSAGE + 1
        if count <= 0:
            self.start = self.size = self.row = np.zeros(0, np.int64)
            self.key = np.zeros(0, np.uint64)
            return
        word = _words_at(raw, "<")
        grams = len(raw) - SEED + 1
        a, b, c = random_words(3, 21) | np.uint64(1)
        least = mix(word[:grams] * a + mix(word[8 : 8 + grams] * b) + word[16 : 16 + grams] * c)
        reach = 1
        while reach * 2 <= span:
            least = np.minimum(least[:-reach], least[reach:])
            reach *= 2
        if reach < span:
            least = np.minimum(least[: len(least) - (span - reach)], least[span - reach :])
        row = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[:count]
        valid = np.arange(count) + PASSAGE <= offsets[row + 1]
        new = np.ones(count, bool)
        new[1:] = (least[1:] != least[:-1]) | (row[1:] != row[:-1]) | ~valid[:-1]
        place = np.flatnonzero(valid)
        heads = np.flatnonzero(new[place])
        self.start = place[heads]
        self.size = np.diff(np.append(heads, len(place)))
        self.key, self.row = least[self.start], row[self.start]


def _ragged(start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """start, start + 1, ... of every run, end to end."""
    ends = np.cumsum(size)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(start - ends + size, size)


def _lists(values: np.ndarray, sizes: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32), pa.array(values))


def _passage_hashes(raw: np.ndarray, places: np.ndarray) -> np.ndarray:
    """A hash of the passage at each place."""
    word, out = _words_at(raw, "<"), np.zeros(len(places), np.uint64)
    for depth, factor in zip((*range(0, PASSAGE - 8, 8), PASSAGE - 8), random_words(7, 22) | np.uint64(1)):
        out = mix(out + word[places + depth] * factor) if len(places) else out
    return out


class CommonPassages:
    """Passages of common keys that a task has met, with the smallest document of each.

    Only that document's passage must meet those of other tasks. When the memory is full it
    starts anew, and some passages travel once more.
    """

    def __init__(self) -> None:
        self.hashes, self.least = np.zeros(0, np.uint64), np.zeros(0, np.int64)

    def meet(self, hashes: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which passages a smaller document has too, and which must meet other tasks."""
        known = len(self.hashes)
        values, group = np.unique(np.concatenate([self.hashes, hashes]), return_inverse=True)
        before = np.full(len(values), np.iinfo(np.int64).max)
        before[group[:known]] = self.least
        least = before.copy()
        np.minimum.at(least, group[known:], doc)
        group = group[known:]
        self.hashes, self.least = (values, least) if len(values) <= REMEMBERED else (self.hashes[:0], self.least[:0])
        return doc > least[group], (doc == least[group]) & (doc < before[group])


def _dealt(key: np.ndarray, tasks: int) -> np.ndarray:
    """The task of a key, independent of the key's lower half."""
    return ((key >> np.uint64(32)) % np.uint64(tasks)).astype(np.int64)


def shared_keys(texts: DataFrame, tasks: int) -> DataFrame:
    """(id, keys, n_docs): for each document the lower halves of keys that others have too.

    Keys that several documents of a slice share are settled there, and go on as a single
    entry with the number of documents, so a passage of very many documents costs each task
    little. Common keys have a row of their own, without an id but with ``n_docs``.
    """

    def propose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches, "text", SLICE_BYTES):
            runs = Runs(*utf8_buffer(batch.column("text")))
            ids = batch.column("id").to_numpy()
            order = np.lexsort((runs.row, runs.key))
            key, row = runs.key[order], runs.row[order]
            first = np.ones(len(key), bool)
            first[1:] = (key[1:] != key[:-1]) | (row[1:] != row[:-1])
            key, row = key[first], row[first]
            head = np.ones(len(key), bool)
            head[1:] = key[1:] != key[:-1]
            holders = np.diff(np.append(np.flatnonzero(head), len(key)))
            holders = np.repeat(holders, holders) if len(key) else np.zeros(0, np.int64)
            several = holders > 1
            low = key.astype(np.uint32).view(np.int32)
            # kind 0: a document asks; 1: a key known to be shared; 2: an answer found here.
            for kind, chosen in ((0, ~several), (1, several & head), (2, several)):
                task, r, k = _dealt(key[chosen], tasks), row[chosen], low[chosen]
                task = r % tasks if kind == 2 else task
                label = holders[chosen] if kind == 1 else ids[r]
                r = np.arange(len(r)) if kind == 1 else r
                by = np.lexsort((r, task))
                task, r, k, label = task[by], r[by], k[by], label[by]
                heads = np.flatnonzero(np.concatenate([[True], (task[1:] != task[:-1]) | (r[1:] != r[:-1])])) if len(task) else np.zeros(0, np.int64)
                # One row for each task holds the documents and their keys.
                sizes = np.diff(np.append(heads, len(task)))
                rows = np.flatnonzero(np.concatenate([[True], task[heads][1:] != task[heads][:-1]])) if len(heads) else heads
                docs = np.diff(np.append(rows, len(heads)))
                keys = np.add.reduceat(sizes, rows) if len(rows) else rows
                yield pa.RecordBatch.from_arrays(
                    [pa.array(task[heads][rows]), pa.array(np.full(len(rows), kind, np.int32)), _lists(label[heads], docs), _lists(sizes.astype(np.int32), docs), _lists(k, keys)],
                    ["task", "kind", "docs", "sizes", "keys"],
                )

    def answer(group: pa.Table) -> pa.Table:
        parts = [np.zeros(0, np.int64)], [np.zeros(0, np.int32)]
        flat = lambda rows, name: rows.column(name).combine_chunks().flatten().to_numpy()
        kind = group.column("kind").to_numpy()
        ready = group.filter(pa.array(kind == 2))
        parts[0].append(np.repeat(flat(ready, "docs"), flat(ready, "sizes")))
        parts[1].append(flat(ready, "keys"))
        asked = group.filter(pa.array(kind == 0))
        docs, keys = np.repeat(flat(asked, "docs"), flat(asked, "sizes")), flat(asked, "keys")
        known = group.filter(pa.array(kind == 1))
        values, place = np.unique(np.concatenate([keys, flat(known, "keys")]), return_inverse=True)
        count = np.bincount(place, np.concatenate([np.ones(len(keys)), flat(known, "docs")]), len(values)).astype(np.int64)
        shared = count[place[: len(keys)]] > 1
        parts[0].append(docs[shared])
        parts[1].append(keys[shared])
        docs, keys = (np.concatenate(p) for p in parts)
        block = docs % tasks
        order = np.argsort(block, kind="stable")
        blocks, sizes = np.unique(block, return_counts=True)
        found = pa.table({"block": blocks, "docs": _lists(docs[order], sizes), "keys": _lists(keys[order], sizes)})
        common = np.flatnonzero(count >= COMMON)
        if not len(common):
            return found
        own = pa.array([-1 - group.column("task")[0].as_py()], pa.int64())
        return pa.concat_tables([found, pa.table({"block": own, "docs": _lists(count[common], [len(common)]), "keys": _lists(values[common], [len(common)])})])

    def gather(group: pa.Table) -> pa.Table:
        docs, keys = (group.column(c).combine_chunks().flatten().to_numpy() for c in ("docs", "keys"))
        if group.column("block")[0].as_py() < 0:
            return pa.table({"id": pa.nulls(len(keys), pa.int64()), "keys": _lists(keys, np.ones(len(keys), np.int64)), "n_docs": docs})
        order = np.argsort(docs, kind="stable")
        ids, sizes = np.unique(docs, return_counts=True)
        return pa.table({"id": ids, "keys": _lists(keys[order], sizes), "n_docs": pa.nulls(len(ids), pa.int64())})

    rows = texts.mapInArrow(propose, "task long, kind int, docs array<long>, sizes array<int>, keys array<int>")
    answers = rows.groupBy("task").applyInArrow(answer, "block long, docs array<long>, keys array<int>")
    return answers.groupBy("block").applyInArrow(gather, "id long, keys array<int>, n_docs long")


def equal_passages(text: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes at ``places`` to the depth of a passage.

    Returns the indexes of suffixes whose passage occurs again, group by group, and where
    each group starts. ``text`` must reach eight bytes beyond the last passage.
    """
    word = _words_at(text, ">")
    at = np.arange(len(places))
    group = np.zeros(len(places), np.int64)

    def ties(order: np.ndarray, *keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        new = np.zeros(len(order), bool)
        new[:1] = True
        for key in keys:
            key = key[order]
            new[1:] |= key[1:] != key[:-1]
        sizes = np.diff(np.append(np.flatnonzero(new), len(order)))
        numbers = np.repeat(np.arange(len(sizes)), sizes)
        again = np.repeat(sizes > 1, sizes)
        return at[order][again], numbers[again]

    # Shallow: quicksort by eight-byte characters, each only within groups that still tie.
    for depth in range(0, SHALLOW, 8):
        key = word[places[at] + depth].astype(np.uint64)
        order = np.lexsort((key, group)) if depth else np.argsort(key)
        at, group = ties(order, group, key)

    # Deep: one level of all blind tries at a time. A node's members are compared with its
    # first one; the nearest place where any differs is where the node branches.
    done_at, done_group, finished = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], 0
    deep = [*range(SHALLOW, PASSAGE - 8, 8), PASSAGE - 8]
    while len(at):
        heads = np.flatnonzero(np.concatenate([[True], group[1:] != group[:-1]]))
        sizes = np.diff(np.append(heads, len(at)))
        model = np.repeat(at[heads], sizes)
        branch = np.full(len(at), PASSAGE, np.int64)
        for depth in reversed(deep):
            differ = word[places[at] + depth].astype(np.uint64) ^ word[places[model] + depth].astype(np.uint64)
            some = np.flatnonzero(differ)
            # The highest set bit tells which of the eight bytes differs first. The bit below
            # it is cleared, so that the value cannot round up to the next power of two.
            high = (differ[some] & ~(differ[some] >> np.uint64(1))).astype(np.float64)
            branch[some] = depth + 7 - (np.frexp(high)[1] - 1) // 8
        branch = np.minimum.reduceat(branch, heads)
        leaf = np.repeat(branch == PASSAGE, sizes)
        done_at.append(at[leaf])
        done_group.append(group[leaf] + finished)
        finished += int(group[-1]) + 1
        at, group, branch = at[~leaf], group[~leaf], np.repeat(branch, sizes)[~leaf]
        byte = text[places[at] + branch]
        at, group = ties(np.lexsort((byte, group)), group, byte)
    at, group = np.concatenate(done_at), np.concatenate(done_group)
    return at, np.flatnonzero(np.concatenate([[True], group[1:] != group[:-1]])) if len(at) else at


def _covered(doc: np.ndarray, start: np.ndarray, size: np.ndarray, text: np.ndarray) -> pa.Table:
    """Spans of passages that a smaller document also holds; runs come with their text."""
    run_of = np.repeat(np.arange(len(doc)), size)
    ends = np.cumsum(size + PASSAGE - 1)
    places = _ragged(ends - size - PASSAGE + 1, size)
    at, heads = equal_passages(np.concatenate([text, np.zeros(8, np.uint8)]), places)
    repeated = np.zeros(len(places), bool)
    if len(at):
        owner = doc[run_of[at]]
        least = np.repeat(np.minimum.reduceat(owner, heads), np.diff(np.append(heads, len(at))))
        repeated[at[owner > least]] = True
    return _spans(*_joined(repeated, doc, start, size))


def _joined(repeated: np.ndarray, doc: np.ndarray, start: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Repeated passages of runs as (doc, begin, end), neighbours of a run as one span."""
    run_of = np.repeat(np.arange(len(doc)), size)
    edge = np.concatenate([[True], run_of[1:] != run_of[:-1], [True]]) if len(run_of) else np.ones(1, bool)
    before, repeated = np.concatenate([[False], repeated]), np.concatenate([repeated, [False]])
    first = np.flatnonzero(repeated & (edge | ~before))
    last = np.flatnonzero(before & (edge | ~repeated)) - 1
    place = _ragged(start, size)
    return doc[run_of[first]], place[first], place[last] + PASSAGE


def _spans(doc: np.ndarray, begin: np.ndarray, end: np.ndarray) -> pa.Table:
    order = np.lexsort((begin, doc))
    ids, sizes = np.unique(doc, return_counts=True)
    return pa.table({"doc": pa.array(ids, pa.int64()), "starts": _lists(begin[order].astype(np.int32), sizes), "ends": _lists(end[order].astype(np.int32), sizes)})


def repeated_spans(texts: DataFrame, keys: DataFrame, tasks: int) -> DataFrame:
    """(doc, starts, ends): byte spans made of passages that a smaller document holds."""
    top = keys.where("n_docs is not null").orderBy(F.desc("n_docs")).limit(COMMON_KEYS).select(F.col("keys")[0].alias("key"))
    common = top.toArrow().column("key").to_numpy().view(np.uint32)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        met = CommonPassages()
        for batch in sliced(batches, "text", SLICE_BYTES):
            raw, offsets = utf8_buffer(batch.column("text"))
            runs, ids = Runs(raw, offsets), batch.column("id").to_numpy()
            wanted = batch.column("keys")
            owner = np.repeat(np.arange(len(wanted)), np.diff(wanted.offsets.to_numpy()))
            pair = lambda row, low: row.astype(np.int64) << 32 | low.astype(np.int64)
            asked = pair(owner, wanted.flatten().to_numpy().view(np.uint32))
            chosen = np.flatnonzero(np.isin(pair(runs.row, runs.key.astype(np.uint32)), asked))
            single = np.isin(runs.key[chosen].astype(np.uint32), common)
            # Passages of common keys go their own ways, those of other keys stay together.
            apart, chosen = chosen[single], chosen[~single]
            run = np.repeat(apart, runs.size[apart])
            place = _ragged(runs.start[apart], runs.size[apart])
            hashes = _passage_hashes(raw, place)
            old, new = met.meet(hashes, ids[runs.row[run]])
            repeats = _joined(old, ids[runs.row[apart]], runs.start[apart] - offsets[runs.row[apart]], runs.size[apart])
            run, place, hashes = run[new], place[new], hashes[new]
            key, start, size, doc = runs.key[chosen], runs.start[chosen], runs.size[chosen], ids[runs.row[chosen]]
            # Of equal runs in this slice only the smallest document's must meet other slices.
            text = raw[_ragged(start, size + PASSAGE - 1)]
            length = size + PASSAGE - 1
            heads = np.cumsum(length) - length
            depth = (np.arange(len(text)) - np.repeat(heads, length)).astype(np.uint64)
            digest = np.add.reduceat(mix((depth << np.uint64(8)) + text), heads) if len(heads) else key
            order = np.lexsort((doc, digest, size, key))
            same = np.zeros(len(order), bool)
            for column in (key, size, digest):
                column = column[order]
                same[1:] |= column[1:] != column[:-1]
            same[:1] = True
            first = np.flatnonzero(same)
            least = np.repeat(doc[order][first], np.diff(np.append(first, len(order))))
            later = np.zeros(len(order), bool)
            later[order] = doc[order] > least
            local = start - offsets[runs.row[chosen]]
            known = _spans(*map(np.concatenate, zip(repeats, (doc[later], local[later], (local + length)[later]))))
            n = known.num_rows
            if n:
                empty = pa.array([None] * n, pa.binary())
                by_task = pa.array(known.column("doc").to_numpy() % tasks)
                docs = _lists(known.column("doc").to_numpy(), np.ones(n, np.int64))
                yield pa.RecordBatch.from_arrays([by_task, docs, known.column("starts").combine_chunks(), known.column("ends").combine_chunks(), empty], ["task", "docs", "starts", "sizes", "text"])
            task = np.concatenate([_dealt(key[~later], tasks), _dealt(hashes, tasks)])
            sent = np.argsort(task, kind="stable")
            task = task[sent]
            doc = np.concatenate([doc[~later], ids[runs.row[run]]])[sent]
            local = np.concatenate([local[~later], place - offsets[runs.row[run]]])[sent]
            start = np.concatenate([start[~later], place])[sent]
            size = np.concatenate([size[~later], np.ones(len(place), np.int64)])[sent]
            rows = np.flatnonzero(np.concatenate([[True], task[1:] != task[:-1]])) if len(task) else task
            if len(rows):
                counts = np.diff(np.append(rows, len(sent)))
                length = size + PASSAGE - 1
                moved = raw[_ragged(start, length)].tobytes()
                edges = np.concatenate([[0], np.cumsum(np.add.reduceat(length, rows))])
                parts = pa.array([moved[a:b] for a, b in zip(edges, edges[1:])], pa.binary())
                lists = [_lists(x, counts) for x in (doc, local.astype(np.int32), size.astype(np.int32))]
                yield pa.RecordBatch.from_arrays([pa.array(task[rows]), *lists, parts], ["task", "docs", "starts", "sizes", "text"])

    def sort(group: pa.Table) -> pa.Table:
        flat = lambda rows, name: rows.column(name).combine_chunks().flatten().to_numpy()
        known = group.filter(group.column("text").is_null())
        runs = group.filter(group.column("text").is_valid())
        text = np.frombuffer(b"".join(runs.column("text").to_pylist()), np.uint8)
        found = _covered(flat(runs, "docs"), flat(runs, "starts").astype(np.int64), flat(runs, "sizes").astype(np.int64), text)
        known = pa.table({"doc": flat(known, "docs"), "starts": known.column("starts"), "ends": known.column("sizes")})
        return pa.concat_tables([found, known.cast(found.schema)])

    rows = texts.join(keys.where("id is not null"), "id").mapInArrow(cut, "task long, docs array<long>, starts array<int>, sizes array<int>, text binary")
    return rows.groupBy("task").applyInArrow(sort, REPEATS)


def without_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id_col, kept, n_bytes, n_removed, n_spans) for every row of ``docs``.

    ``kept`` is the text's UTF-8 bytes without each byte that lies in a PASSAGE-byte string
    which also starts in a document with a smaller id. Passages are judged on the input
    and never cross documents; ``n_spans`` counts the maximal removed runs. A null text is
    empty. A row without an id loses nothing and takes nothing from others; rows that share
    an id must share their text. Other columns are ignored.
    """
    tables = SharedTables(docs.sparkSession)
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    named = texts.where("id is not null")
    size = named.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    keys = tables.store("keys", shared_keys(named, 1 + size // KEY_BYTES))
    found = repeated_spans(named, keys, 1 + size // SORT_BYTES)
    spans = found.groupBy(F.col("doc").alias("id")).agg(F.flatten(F.collect_list("starts")).alias("starts"), F.flatten(F.collect_list("ends")).alias("ends"))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches, "text", SLICE_BYTES):
            raw, offsets = utf8_buffer(batch.column("text"))
            depth = np.zeros(len(raw) + 1, np.int32)
            for name, step in (("starts", 1), ("ends", -1)):
                lists = batch.column(name)
                at = lists.flatten().to_numpy() + np.repeat(offsets[:-1], lists.value_lengths().fill_null(0).to_numpy())
                depth += step * np.bincount(at, minlength=len(depth)).astype(np.int32)
            gone = np.cumsum(depth[:-1]) > 0
            head = gone.copy()
            head[1:] &= ~gone[:-1]
            head[offsets[:-1][offsets[:-1] < len(raw)]] = gone[offsets[:-1][offsets[:-1] < len(raw)]]
            sums = [np.concatenate([[0], np.cumsum(x)])[offsets] for x in (gone, head)]
            kept = [raw[a:b][~gone[a:b]].tobytes() for a, b in zip(offsets, offsets[1:])]
            columns = [batch.column("id"), pa.array(kept, pa.binary()), *(pa.array(np.diff(x)) for x in (offsets, *sums))]
            yield pa.RecordBatch.from_arrays(columns, ["id", "kept", "n_bytes", "n_removed", "n_spans"])

    # Both joins take the documents with an id, so their texts are shuffled once for the two.
    none = F.lit(None).cast("array<int>")
    rest = texts.where("id is null").select("id", "text", none.alias("starts"), none.alias("ends"))
    out = named.join(spans, "id", "left").union(rest).mapInArrow(remove, "id long, kept binary, n_bytes long, n_removed long, n_spans long")
    return out.withColumnRenamed("id", id_col)


def document_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document earlier documents hold already, and a digest of the rest."""
    found = without_repeated_passages(table(spark, folder, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
