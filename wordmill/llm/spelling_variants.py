"""Spelling variants: words of a collection that differ from a more frequent one by one edit.

The vocabulary is an acceptor: a minimal automaton that reads exactly the known words. Read
through a transducer that changes one character, and by the same acceptor again, it gives
every pair of words at one edit. Words are dealt out by the half that such a pair shares, its
start or, read backwards, its end, so each task composes the automaton of a bounded part.
"""

from __future__ import annotations

import re
import sys
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordmill.llm.batches import sliced
from wordmill.operators.shared_tables import SharedTables

# Letters a-z and U+00C0 to U+00FF, in UTF-8.
LETTERS = re.compile(rb"(?:[a-z]+|\xc3[\x80-\xbf])+")
WORDS_PER_TASK = 20_000


def document_words(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id_col, word, n): the distinct words of each text and how often they occur there.

    Words are runs of Latin letters (A-Z, a-z, U+00C0 to U+00FF); only A-Z are lower-cased.
    A null or empty text has no words, and repeated rows are counted each.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches, "text", 1 << 20):
            rows, words, counts = [], [], []
            for row, text in enumerate(batch.column("text")):
                found = Counter(LETTERS.findall(text.as_buffer().to_pybytes().lower())) if text.is_valid else {}
                rows += [row] * len(found)
                words += found.keys()
                counts += found.values()
            columns = [batch.column("id").take(pa.array(rows, pa.int32())), pa.array(words, pa.binary()).cast(pa.string()), pa.array(counts, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, [id_col, "word", "n"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(run, f"`{id_col}` {kind}, word string, n long")


class Acceptor:
    """Minimal automaton over words that arrive in groups, each with an initial state.

    Equal remainders of words share one state, whichever group they come from. A word is
    known by its place among the sorted words that its initial state accepts, so pairs of
    words are pairs of places and no text is built while searching.
    """

    def __init__(self) -> None:
        self.known: dict[tuple, int] = {}
        self.final: list[bool] = []
        self.size: list[int] = []
        self.edges: list[dict[str, tuple[int, int]]] = []  # label: (next state, words before it)
        self.shared: dict[tuple[int, int], list[tuple[int, int]]] = {}
        self.edited: dict[int, list[tuple[int, int]]] = {}

    def state(self, words: list[str], low: int, high: int, at: int) -> int:
        """The state that accepts what follows position ``at`` in the sorted words[low:high]."""
        final = len(words[low]) == at
        begin = low + final
        parts = []
        while begin < high:
            label, end = words[begin][at], begin + 1
            while end < high and words[end][at] == label:
                end += 1
            parts.append((label, self.state(words, begin, end, at + 1), begin - low))
            begin = end
        key = (final, *parts)
        if key not in self.known:
            self.known[key] = len(self.final)
            self.final.append(final)
            self.size.append(high - low)
            self.edges.append({label: (after, before) for label, after, before in parts})
        return self.known[key]

    def _both(self, p: int, q: int, without: str = "") -> list[tuple[int, int]]:
        found = [(0, 0)] if self.final[p] and self.final[q] else []
        others = self.edges[q]
        for label, (after, before) in self.edges[p].items():
            if label in others and label != without:
                other, start = others[label]
                for i, j in self.equal_words(after, other):
                    found.append((before + i, start + j))
        return found

    def equal_words(self, p: int, q: int) -> list[tuple[int, int]]:
        """Places of the words that both states accept: the edit is made, the rest must agree."""
        if (p, q) not in self.shared:
            self.shared[p, q] = [(i, i) for i in range(self.size[p])] if p == q else self._both(p, q)
        return self.shared[p, q]

    def one_edit_pairs(self, state: int) -> list[tuple[int, int]]:
        """Places of all pairs of accepted words that differ by one edit, each pair once."""
        if state in self.edited:
            return self.edited[state]
        found = []
        steps = list(self.edges[state].items())
        for k, (label, (after, before)) in enumerate(steps):
            for i, j in self.one_edit_pairs(after):  # both words go on alike
                found.append((before + i, before + j))
            for _, (other, start) in steps[k + 1 :]:  # one character for another
                for i, j in self.equal_words(after, other):
                    found.append((before + i, start + j))
            # One character less. Of a run of equal characters the last one goes.
            for i, j in self._both(after, state, label):
                found.append((before + i, j))
        self.edited[state] = found
        return found


def _pairs_of_part(part: pa.Table) -> pa.Table:
    """Pairs of words at one edit among groups of words that share a start or an end."""
    rows = []
    for word, n, backwards, shared in zip(*(part.column(c).to_pylist() for c in ("word", "n", "backwards", "shared"))):
        rows.append((backwards, shared, (word[::-1] if backwards else word), n))
    rows.sort()
    limit = sys.getrecursionlimit()
    sys.setrecursionlimit(max(limit, 1000 + 4 * max(len(r[2]) for r in rows)))
    acceptor, found = Acceptor(), []
    begin = 0
    while begin < len(rows):
        backwards, shared, first, _ = rows[begin]
        end = begin + 1
        while end < len(rows) and rows[end][:2] == (backwards, shared) and rows[end][2][:shared] == first[:shared]:
            end += 1
        if end > begin + 1:
            words = [r[2] for r in rows[begin:end]]
            for i, j in acceptor.one_edit_pairs(acceptor.state(words, 0, len(words), shared)):
                one, two = words[i], words[j]
                least = min(len(one), len(two))
                half = least // 2
                # Each pair belongs to one group: by its start, or else by its end.
                if backwards:
                    own = shared == least - half and one[::-1][:half] != two[::-1][:half]
                else:
                    own = shared == half
                if own:
                    found += [(begin + i, begin + j), (begin + j, begin + i)]
        begin = end
    sys.setrecursionlimit(limit)
    text = lambda k: rows[k][2][::-1] if rows[k][0] else rows[k][2]
    return pa.table(
        {
            "word": pa.array([text(i) for i, _ in found], pa.string()),
            "near": pa.array([text(j) for _, j in found], pa.string()),
            "near_n": pa.array([rows[j][3] for _, j in found], pa.int64()),
        }
    )


def one_edit_neighbours(vocabulary: DataFrame, words_per_task: int = WORDS_PER_TASK) -> DataFrame:
    """(word, near, near_n) for all ordered pairs of distinct words that differ by exactly one
    inserted, deleted or replaced code point; ``vocabulary`` has (word, n), each word once.

    With one edit, two words of at least m code points share their first m // 2 or their last
    m - m // 2. Every word therefore meets others by two or three such halves, and no more
    words share one than there are ways to fill the other half.
    """
    length = F.length("word")
    half = lambda backwards, size: F.struct(F.lit(backwards).alias("backwards"), F.floor(size).cast("int").alias("shared"))
    halves = F.array_distinct(F.array(half(False, length / 2), half(False, (length - 1) / 2), half(True, (length + 1) / 2), half(True, length / 2)))
    parts = 1 + 3 * vocabulary.count() // words_per_task
    rows = vocabulary.where("word <> ''").select("word", "n", F.explode(halves).alias("half")).select("word", "n", "half.*")
    text = F.when(F.col("backwards"), F.right("word", F.col("shared"))).otherwise(F.left("word", F.col("shared")))
    dealt = rows.withColumn("part", F.pmod(F.xxhash64("backwards", "shared", text), F.lit(parts)))
    return dealt.repartition(parts, "part").groupBy("part").applyInArrow(_pairs_of_part, "word string, near string, near_n long")


def last_forms(forms: DataFrame) -> DataFrame:
    """(word, root) for (word, form) rows without cycles: where a chain of forms ends.

    Every round doubles the steps that a word has taken, so few rounds reach any end.
    """
    tables = SharedTables(forms.sparkSession)
    step, ups = 0, tables.store("0", forms.select("word", F.col("form").alias("root")))
    while True:
        further = ups.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if ups.join(further, "root", "left_semi").isEmpty():
            return ups
        step += 1
        ups = tables.store(str(step), ups.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")))
        tables.drop(str(step - 1))


def spelling_variants(words: DataFrame, min_length: int = 5, min_count: int = 3, ratio: int = 2) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for every frequent word of (word, n) counts.

    Counts of one word are added up. Words of at least ``min_length`` code points and
    ``min_count`` occurrences stay. ``n_near`` counts the others at one edit; ``form`` is the
    most frequent of these (of several, the first by code points) if it occurs at least
    ``ratio`` times (2 or more) as often as the word, and null otherwise. ``root`` follows
    forms to the last one, or is the word itself. Null words are left out.
    """
    tables = SharedTables(words.sparkSession)
    counts = words.where(F.length("word") >= min_length).groupBy("word").agg(F.sum("n").alias("n"))
    vocabulary = tables.store("vocabulary", counts.where(F.col("n") >= min_count))
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near"))
    near = one_edit_neighbours(vocabulary).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best.alias("best"))
    found = vocabulary.join(near, "word", "left")
    above = -F.col("best.less") >= ratio * F.col("n")
    found = found.select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(above, F.col("best.near")).alias("form"), F.when(above, -F.col("best.less")).alias("form_n"))
    found = tables.store("forms", found)
    roots = last_forms(found.where("form is not null"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
