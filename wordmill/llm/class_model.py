"""Scoring texts with a class-based bigram language model.

Exchange clustering puts words into classes so that the class of a word tells most about
the class of the next one. A token's probability is the probability of its class after the
class before it, times the share of the word in its class.

The most frequent words settle first, moving one at a time. Then every word of the
vocabulary moves to the class that its own neighbours speak for, all words at once, in
rounds over a table of (word, neighbouring class, n) counts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordmill.llm.batches import sliced, utf8_buffer
from wordmill.llm.words import SPACED, WordHasher, mix
from wordmill.operators.shared_tables import SharedTables
from wordmill.plans.tables import table

CLASSES = 64
ROUNDS = 5
# The first classes come from the most frequent words and from the endings of all others.
OWN_WORDS = 1000
ENDINGS = 512
# Rounds in which all words move.
WORD_ROUNDS = 2
# How many neighbours' worth of evidence a word takes from other words with its ending.
ENDING_WEIGHT = 4.0
# Words with at least this share of all tokens travel with the tasks, so there are never more
# than 2 million, 18 bytes each; rarer words are looked up by a join.
CARRIED_SHARE = 1 / 2_000_000
# Tokens and words whose counts meet in one task.
TASK_TOKENS = 4_000_000
TASK_WORDS = 50_000
PRIOR_WEIGHT = 20.0
END = np.uint64(0x5EED)


@dataclass
class Tokens:
    """The tokens of a slice of texts: each text's words, then one end."""

    hashes: np.ndarray
    endings: np.ndarray
    first: np.ndarray

    @classmethod
    def of(cls, hasher: WordHasher, column: pa.Array) -> Tokens:
        raw, offsets = utf8_buffer(column)
        words, starts, ends = hasher.located(raw, offsets)
        first = np.searchsorted(starts, offsets)
        code = np.zeros(len(words), np.uint64)
        for back in (3, 2, 1):
            place = np.maximum(ends - back, starts)
            code = code * np.uint64(256) + hasher.kind.values[raw[place]] % np.uint64(251)
        endings = (mix(code) % np.uint64(ENDINGS)).astype(np.int64)
        at = first[1:]
        return cls(np.insert(words, at, END), np.insert(endings, at, ENDINGS), first + np.arange(len(first)))


def _totals(hashes: np.ndarray, endings: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, ...]:
    order = np.argsort(hashes)
    hashes = hashes[order]
    heads = np.flatnonzero(np.concatenate([[True], hashes[1:] != hashes[:-1]])) if len(hashes) else np.zeros(0, np.int64)
    sums = np.add.reduceat(counts[order], heads) if len(heads) else counts[:0]
    return hashes[heads], endings[order][heads], sums


def count_tokens(texts: DataFrame) -> DataFrame:
    """(word, ending, n) over all (text) rows; ``word`` is a hash, the end is a word too."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, held = WordHasher(SPACED), []

        def merged() -> pa.RecordBatch:
            words, endings, n = _totals(*(np.concatenate(c) for c in zip(*held)))
            held.clear()
            return pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(endings), pa.array(n)], ["word", "ending", "n"])

        for batch in sliced(batches, "text"):
            tokens = Tokens.of(hasher, batch.column("text"))
            held.append(_totals(tokens.hashes, tokens.endings, np.ones(len(tokens.hashes), np.int64)))
            if sum(len(h[0]) for h in held) > 2_000_000:
                yield merged()
        if held:
            yield merged()

    partial = texts.select("text").mapInArrow(run, "word long, ending long, n long")
    return partial.groupBy("word").agg(F.max("ending").alias("ending"), F.sum("n").alias("n"))


class Units:
    """What is clustered: frequent words by themselves, other words by their ending, the end."""

    def __init__(self, words: np.ndarray):
        self.words = np.sort(words)
        self.size = len(words) + ENDINGS + 1

    def of(self, hashes: np.ndarray, endings: np.ndarray) -> np.ndarray:
        out = endings + len(self.words)
        if len(self.words):
            at = np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)
            own = self.words[at] == hashes
            out[own] = at[own]
        return out


def count_unit_pairs(texts: DataFrame, units: Units) -> np.ndarray:
    """How often each unit follows each other one; a text starts behind an end.

    The table has ``units.size`` squared cells at any size of the input, and tasks send
    only sums.
    """
    size = units.size

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, total = WordHasher(SPACED), np.zeros(size * size, np.int64)
        for batch in sliced(batches, "text"):
            tokens = Tokens.of(hasher, batch.column("text"))
            unit = units.of(tokens.hashes, tokens.endings)
            total += np.bincount(np.concatenate([[size - 1], unit[:-1]]) * size + unit, minlength=size * size)
        used = np.flatnonzero(total)
        for at in range(0, len(used), 100_000):
            some = used[at : at + 100_000]
            yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], ["pair", "n"])

    sums = texts.select("text").mapInArrow(run, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))
    found = sums.toArrow()
    counts = np.zeros(size * size)
    counts[found.column("pair").to_numpy()] = found.column("n").to_numpy()
    return counts.reshape(size, size)


def exchange_clusters(pairs: np.ndarray, classes: int = CLASSES, rounds: int = ROUNDS) -> np.ndarray:
    """The class of every unit, after moving each in turn to the class where the class
    bigram likelihood of all pairs is greatest, until no unit moves or ``rounds`` are over."""
    f = lambda x: x * np.log(np.maximum(x, 1))
    size = len(pairs)
    weight = pairs.sum(axis=0)
    label = np.zeros(size, np.int64)
    # The heaviest units start alone and draw their likes out of the class of all others.
    label[np.argsort(-weight, kind="stable")] = np.minimum(np.arange(size), classes - 1)
    member = np.zeros((size, classes))
    member[np.arange(size), label] = 1
    table = member.T @ pairs @ member
    diagonal = np.arange(classes)
    for _ in range(rounds):
        moved = 0
        for w in np.argsort(-weight, kind="stable"):
            if not weight[w]:
                continue
            after = np.bincount(label, pairs[w], classes)
            before = np.bincount(label, pairs[:, w], classes)
            old, own = label[w], pairs[w, w]
            after[old] -= own
            before[old] -= own
            table[old] -= after
            table[:, old] -= before
            table[old, old] -= own
            base = f(table)
            rows, columns = f(table + after) - base, f(table + before[:, None]) - base
            gain = rows.sum(axis=1) - rows[diagonal, diagonal] + columns.sum(axis=0) - columns[diagonal, diagonal]
            gain += f(table[diagonal, diagonal] + after + before + own) - base[diagonal, diagonal]
            out, into = table.sum(axis=1) + before, table.sum(axis=0) + after
            gain -= f(out + after.sum() + own) - f(out) + f(into + before.sum() + own) - f(into)
            new = int(gain.argmax())
            label[w] = new
            moved += new != old
            table[new] += after
            table[:, new] += before
            table[new, new] += own
        if not moved:
            break
    return label


@dataclass
class Carried:
    """Frequent words with their counts and classes, and the classes of endings for the rest."""

    words: np.ndarray  # sorted
    counts: np.ndarray
    label: np.ndarray
    by_ending: np.ndarray

    @classmethod
    def of(cls, rows: DataFrame, n: int, by_ending: np.ndarray) -> Carried:
        """From (word, n, label) rows with ``n`` tokens in all."""
        found = rows.where(F.col("n") >= F.lit(n * CARRIED_SHARE)).select("word", "n", "label").toArrow()
        words, counts, label = (found.column(c).to_numpy() for c in ("word", "n", "label"))
        words = words.view(np.uint64)
        order = np.argsort(words)
        return cls(words[order], counts[order], label[order].astype(np.uint8), by_ending)

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where each word is, and whether it is there at all."""
        if not len(self.words):
            return np.zeros(len(hashes), np.int64), np.zeros(len(hashes), bool)
        at = np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)
        return at, self.words[at] == hashes

    def labels(self, tokens: Tokens) -> np.ndarray:
        at, known = self.find(tokens.hashes)
        out = self.by_ending[tokens.endings]
        out[known] = self.label[at[known]]
        return out


def _lists(values: np.ndarray, sizes: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32), pa.array(values))


def count_neighbours(texts: DataFrame, carried: Carried, tasks: int) -> DataFrame:
    """(task, words, endings, sizes, cells): how often each word stands behind and before each class.

    A cell is n * 2 * CLASSES plus the class before the word, or CLASSES plus the class after
    it. Each row holds the words that one of ``tasks`` groups is to receive.
    """
    shared = texts.sparkSession.sparkContext.broadcast(carried)
    wide = 2 * CLASSES

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, held = WordHasher(SPACED), []

        def merged() -> pa.RecordBatch:
            hashes, endings, before, after = (np.concatenate(c) for c in zip(*held))
            held.clear()
            words, first, index = np.unique(hashes, return_index=True, return_inverse=True)
            task = (words % np.uint64(tasks)).astype(np.int64)
            order = np.argsort(task, kind="stable")
            rank = np.empty(len(words), np.int64)
            rank[order] = np.arange(len(words))
            index = rank[index] * wide
            cells, n = np.unique(np.concatenate([index + before, index + CLASSES + after]), return_counts=True)
            sizes = np.bincount(cells // wide, minlength=len(words))
            task = task[order]
            rows = np.flatnonzero(np.concatenate([[True], task[1:] != task[:-1]]))
            counts = np.diff(np.append(rows, len(task)))
            columns = [_lists(words[order].view(np.int64), counts), _lists(endings[first][order].astype(np.int32), counts)]
            columns += [_lists(sizes.astype(np.int32), counts), _lists(n * wide + cells % wide, np.add.reduceat(sizes, rows))]
            return pa.RecordBatch.from_arrays([pa.array(task[rows]), *columns], ["task", "words", "endings", "sizes", "cells"])

        for batch in sliced(batches, "text"):
            tokens = Tokens.of(hasher, batch.column("text"))
            label = shared.value.labels(tokens)
            # A text's first word stands behind an end, and its end before the next text.
            held.append((tokens.hashes, tokens.endings.astype(np.int16), np.roll(label, 1), np.roll(label, -1)))
            if sum(len(h[0]) for h in held) > 2_000_000:
                yield merged()
        if held:
            yield merged()

    return texts.select("text").mapInArrow(run, "task long, words array<long>, endings array<int>, sizes array<int>, cells array<long>")


def move_words(neighbours: DataFrame, between: np.ndarray, profiles: np.ndarray, settled: tuple[np.ndarray, np.ndarray]) -> DataFrame:
    """(word, n, label, behind): the class of every word that its neighbours make most likely.

    ``between`` counts classes behind classes, ``profiles`` holds the neighbours of an average
    word of each ending, which decide for words seen too seldom. ``settled`` words keep their
    class. Rows without a word sum up how often the words put into class ``label`` stand
    ``behind`` each class.
    """
    expected = between.sum(axis=1, keepdims=True) * between.sum(axis=0) / max(between.sum(), 1)
    # Log of how much more often than by chance one class follows another.
    gain = np.log((between + 0.5 * expected + 1e-3) / (1.5 * expected + 1e-3))
    wide = 2 * CLASSES

    def assign(group: pa.Table) -> pa.Table:
        hashes, endings, sizes, cells = (group.column(c).combine_chunks().flatten().to_numpy() for c in ("words", "endings", "sizes", "cells"))
        words, first, index = np.unique(hashes.view(np.uint64), return_index=True, return_inverse=True)
        place = np.repeat(index, sizes) * wide + cells % wide
        counts = np.bincount(place, cells // wide, len(words) * wide).reshape(-1, wide)
        evidence = counts + ENDING_WEIGHT * profiles[endings[first]]
        label = (evidence[:, :CLASSES] @ gain + evidence[:, CLASSES:] @ gain.T).argmax(axis=1)
        at = np.minimum(np.searchsorted(settled[0], words), len(settled[0]) - 1)
        fixed = settled[0][at] == words
        label[fixed] = settled[1][at[fixed]]
        behind = np.zeros((CLASSES, CLASSES))
        np.add.at(behind, label, counts[:, :CLASSES])
        n = counts[:, :CLASSES].sum(axis=1)
        none = pa.nulls(len(words), pa.list_(pa.int64()))
        return pa.table(
            {
                "word": pa.concat_arrays([pa.array(words.view(np.int64)), pa.nulls(CLASSES, pa.int64())]),
                "n": pa.array(np.concatenate([n, np.zeros(CLASSES)]).astype(np.int64)),
                "label": pa.array(np.concatenate([label, np.arange(CLASSES)]).astype(np.int32)),
                "behind": pa.concat_arrays([none, _lists(behind.astype(np.int64).ravel(), np.full(CLASSES, CLASSES))]),
            }
        )

    return neighbours.groupBy("task").applyInArrow(assign, "word long, n long, label int, behind array<long>")


@dataclass
class ClassModel:
    """Everything a task needs: bounded tables, whatever the size of the training text."""

    context: Carried  # classes as what comes before a word
    label: np.ndarray  # classes of the carried words themselves
    move: np.ndarray  # log10 probability of a class after a class, less the class's weight
    n: int
    types: int


def train(texts: DataFrame, tables: SharedTables) -> tuple[ClassModel, DataFrame]:
    """The model of all (text) rows, and the stored (word, n, label) rows of all words."""
    counts = tables.store("counts", count_tokens(texts))
    n, types = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    top = Carried.of(counts.withColumn("label", F.lit(0)), n, np.zeros(ENDINGS + 1, np.uint8))
    words = top.words[np.lexsort((top.words, -top.counts))]
    units = Units(words[words != END][:OWN_WORDS])
    pairs = count_unit_pairs(texts, units)
    label = exchange_clusters(pairs)

    member = np.zeros((units.size, CLASSES))
    member[np.arange(units.size), label] = 1
    between = member.T @ pairs @ member
    by_ending = label[len(units.words) :].astype(np.uint8)
    profiles = np.hstack([pairs.T @ member, pairs @ member])[len(units.words) :]
    profiles /= np.maximum(profiles[:, :CLASSES].sum(axis=1, keepdims=True), 1)
    settled = np.append(units.words, END), np.append(label[: len(units.words)], label[-1])
    order = np.argsort(settled[0])
    settled = settled[0][order], settled[1][order]

    at, own = np.searchsorted(settled[0], top.words), np.isin(top.words, settled[0])
    first = counts.select("word", "n", F.get(F.lit(by_ending.tolist()), F.col("ending").cast("int")).alias("label"))
    context = Carried.of(first, n, by_ending)
    context.label[own] = settled[1][at[own]]
    tasks = 1 + max(n // TASK_TOKENS, types // TASK_WORDS)
    for step in range(WORD_ROUNDS):
        moved = tables.store(f"classes{step}", move_words(count_neighbours(texts, context, tasks), between, profiles, settled))
        sums = moved.where("word is null").select("label", F.posexplode("behind").alias("before", "n"))
        between = np.zeros((CLASSES, CLASSES))
        for row in sums.groupBy("before", "label").agg(F.sum("n").alias("n")).collect():
            between[row.before, row.label] = row.n
        known = moved.where("word is not null").select("word", "n", "label")
        latest = Carried.of(known, n, by_ending)
        if step < WORD_ROUNDS - 1:
            context = latest

    # Each class also holds one unseen word, so its shares add up to one.
    kinds = np.zeros(CLASSES)
    for k, size in known.groupBy("label").count().collect():
        kinds[k] = size
    weight = between.sum(axis=0) + 0.5 * (kinds + 1)
    prior = (between.sum(axis=0) + 1) / (between.sum() + CLASSES)
    follow = (between + PRIOR_WEIGHT * prior) / (between.sum(axis=1, keepdims=True) + PRIOR_WEIGHT)
    return ClassModel(context, latest.label, np.log10(follow) - np.log10(weight), n, types), known


def score_texts(docs: DataFrame, train_on: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Log10 probabilities of all texts under a model learnt from some of them.

    ``train_on`` is an SQL condition that picks the training rows. Returns (id_col,
    held_out, n_tokens, n_known, train_tokens, base_score, score): tokens are the text's
    words and one end; ``base_score`` comes from single word counts, ``score`` from the
    class model. A null or empty text has its end alone. Rows that share an id (or have
    none) are scored together as one document; a null condition means held out. Other
    columns matter only to the condition.
    """
    tables = SharedTables(docs.sparkSession)
    rows = docs.select(
        F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"), F.coalesce(F.expr(train_on), F.lit(False)).alias("learnt")
    )
    model, known_words = train(rows.where("learnt"), tables)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m, hasher = shared.value, WordHasher(SPACED)
        for batch in sliced(batches, "text"):
            tokens = Tokens.of(hasher, batch.column("text"))
            starts = tokens.first[:-1]
            label = m.context.labels(tokens)
            # Every text ends with an end, so its first word follows one too.
            before = np.roll(label, 1).astype(np.int64)
            at, carried = m.context.find(tokens.hashes)
            logs, moves = np.zeros(len(at)), np.zeros(len(at))
            logs[carried] = np.log10(m.context.counts[at[carried]] + 0.5)
            moves[carried] = m.move[before[carried], m.label[at[carried]]]
            sums = [np.add.reduceat(x, starts) for x in (np.ones(len(at), np.int64), carried.astype(np.int64), logs, moves)]
            # Words that are not carried follow as rows of their own, to meet their counts and
            # classes. An unseen word has the class of its ending.
            rare = np.flatnonzero(~carried)
            ids, learnt = batch.column("id"), batch.column("learnt")
            row = pa.array(np.searchsorted(tokens.first, rare, side="right") - 1)
            zeros = np.zeros(len(rare), np.int64)
            place = mix(np.arange(len(ids), dtype=np.uint64) + np.uint64(len(at)))
            columns = [np.concatenate([place, tokens.hashes[rare]]).view(np.int64), np.concatenate([zeros[:0], np.zeros(len(ids), np.int64), zeros + 1])]
            columns += [np.concatenate([np.zeros(len(ids), np.int32), x[rare].astype(np.int32)]) for x in (before, m.context.by_ending[tokens.endings])]
            columns += [np.concatenate([s, zeros.astype(s.dtype)]) for s in sums]
            yield pa.RecordBatch.from_arrays(
                [pa.concat_arrays([c, c.take(row)]) for c in (ids, learnt)] + [pa.array(c) for c in columns],
                ["id", "learnt", "word", "rare", "before", "unseen", "tokens", "known", "logs", "moves"],
            )

    parts = rows.mapInArrow(run, "id long, learnt boolean, word long, rare long, before int, unseen int, tokens long, known long, logs double, moves double")
    # A word that is not carried has a bounded share of all tokens, so no key is hot.
    n = F.coalesce("n", F.lit(0))
    met = parts.join(known_words, "word", "left")
    moves = F.expr(f"array({','.join(f'{x!r}D' for x in model.move.ravel().tolist())})")
    move = F.get(moves, F.col("before") * CLASSES + F.coalesce("label", "unseen"))
    sums = met.groupBy("id").agg(
        F.min("learnt").alias("learnt"),
        F.sum("tokens").alias("n_tokens"),
        F.sum(F.col("known") + F.when((F.col("rare") > 0) & (n > 0), 1).otherwise(0)).alias("n_known"),
        F.sum(F.col("logs") + F.col("rare") * F.log10(n + 0.5)).alias("logs"),
        F.sum(F.col("moves") + F.col("rare") * move).alias("moves"),
    )
    return sums.select(
        F.col("id").alias(id_col),
        (~F.col("learnt")).alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.n).cast("long").alias("train_tokens"),
        (F.col("logs") - F.col("n_tokens") * F.lit(float(np.log10(model.n + 0.5 * (model.types + 1))))).alias("base_score"),
        (F.col("logs") + F.col("moves")).alias("score"),
    )


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document, learning from all but the fifth that a checksum of the id holds out."""
    return score_texts(table(spark, folder, "documents"), "crc32(cast(doc_id as string)) % 5 <> 1")
