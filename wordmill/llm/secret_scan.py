"""Finding credentials in texts, with a random forest that removes false findings.

Long strings that mix letters and digits, and values assigned to names such as ``token``,
are candidates. Most long strings are harmless: ids, checksums, placeholders, compound
words. The forest learns from labelled findings how credentials differ in length, in how
their characters follow one another, in how much of them a dictionary covers, in the path
they stand under and in the words around them.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordmill.llm.batches import sliced
from wordmill.operators.shared_tables import SharedTables

NAMES = r"(?:api|key|token|secret|passwo?r?d|passwd|pwd|credential|auth)"
CANDIDATE = re.compile(
    rf"(?i:{NAMES})[\w.-]{{0,30}}[\"']?[ \t]{{0,3}}[:=]{{1,2}}[ \t]{{0,3}}[\"']?(?P<value>[^\s\"'<>]{{6,}})"
    r"|(?<![\w+/=~-])(?P<run>[\w+/=~-]{16,})",
    re.ASCII,
)
NAMED = re.compile(NAMES, re.I)
HARMLESS_NAMES = re.compile(r"\b(?:sha\d*|md5|checksum|digest|commit|revision|uuid|guid|id|version|isbn|order|invoice|serial)\b", re.I)
TRYOUTS = re.compile(r"test|example|sample|demo|spec|fixture|doc", re.I)
PLACEHOLDER = re.compile(r"your|example|change|dummy|placeholder|xxx|\*\*\*|<|\$\{|(.)\1{5}", re.I)
FEATURES = [
    "length",
    "distinct",
    "digits",
    "upper",
    "lower",
    "symbols",
    "hexadecimal",
    "switches",
    "surprise",
    "entropy",
    "covered",
    "longest_word",
    "placeholder",
    "assigned",
    "quoted",
    "named",
    "harmless_name",
    "tryout_path",
    "groups",
]
MAX_DICTIONARY = 1_000_000
TREES, DEPTH = 60, 8


class Describer:
    """Turns a candidate and its surroundings into numbers."""

    def __init__(self, words: Iterable[str]):
        self.words = {w for w in (w.strip().lower() for w in words) if len(w) >= 4}
        pairs: dict[str, int] = {}
        firsts: dict[str, int] = {}
        for word in self.words:
            for a, b in zip(word, word[1:]):
                pairs[a + b] = pairs.get(a + b, 0) + 1
                firsts[a] = firsts.get(a, 0) + 1
        self.pairs, self.firsts = pairs, firsts

    def surprise(self, text: str) -> float:
        """Bits per character that the dictionary's letter transitions need for ``text``."""
        bits = [-math.log2((self.pairs.get(a + b, 0) + 0.1) / (self.firsts.get(a, 0) + 4)) for a, b in zip(text, text[1:])]
        return sum(bits) / max(len(bits), 1)

    def covered(self, text: str) -> tuple[int, int]:
        """How many characters dictionary words cover from left to right, and the longest word."""
        at = total = longest = 0
        while at < len(text) - 3:
            size = next((n for n in range(min(16, len(text) - at), 3, -1) if text[at : at + n] in self.words), 0)
            total, longest, at = total + size, max(longest, size), at + max(size, 1)
        return total, longest

    def describe(self, value: str, before: str, after: str, path: str) -> list[float]:
        text, low, n = value, value.lower(), len(value)
        kinds = ["d" if c.isdigit() else "u" if c.isupper() else "l" if c.islower() else "s" for c in text]
        shares = [text.count(c) / n for c in set(text)]
        total, longest = self.covered(low)
        return [
            float(len(value)),
            len(shares) / n,
            *(kinds.count(k) / n for k in "duls"),
            float(all(c in "0123456789abcdefABCDEF" for c in text)),
            sum(a != b for a, b in zip(kinds, kinds[1:])) / n,
            self.surprise(low),
            -sum(s * math.log2(s) for s in shares),
            total / n,
            float(longest),
            float(bool(PLACEHOLDER.search(text))),
            float(bool(re.search(r"[:=]\s*[\"']?$", before))),
            float(before[-1:] in "\"'" and before != "" and after[:1] == before[-1:]),
            float(bool(NAMED.search(before))),
            float(bool(HARMLESS_NAMES.search(before))),
            float(bool(TRYOUTS.search(path))),
            float(text.count("-") + text.count("_") + text.count("/")),
        ]


def candidates(text: str) -> Iterator[tuple[int, str]]:
    """Start and value of every string in ``text`` that may be a credential."""
    for match in CANDIDATE.finditer(text):
        value = match["value"] or match["run"]
        if match["value"] or (any(c.isdigit() for c in value) and any(c.isalpha() for c in value)):
            yield match.start("value" if match["value"] else "run"), value


def find_candidates(docs: DataFrame, dictionary: DataFrame, id_col: str = "doc_id", text_col: str = "text", path_col: str = "source") -> DataFrame:
    """(id_col, start, value, features) of every candidate in every whole text.

    ``dictionary`` is a word list (its first column) of at most MAX_DICTIONARY entries.
    """
    words = [r[0] for r in dictionary.select(dictionary.columns[0]).dropna().limit(MAX_DICTIONARY + 1).collect()]
    if len(words) > MAX_DICTIONARY:
        raise ValueError(f"the dictionary has more than {MAX_DICTIONARY} entries")
    shared = docs.sparkSession.sparkContext.broadcast(words)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        describer = Describer(shared.value)
        for batch in sliced(batches, "text"):
            rows, starts, values, features = [], [], [], []
            texts, paths = batch.column("text").to_pylist(), batch.column("path").to_pylist()
            for i, text in enumerate(texts):
                for start, value in candidates(text or ""):
                    end = start + len(value)
                    rows.append(i)
                    starts.append(start)
                    values.append(value)
                    features.append(describer.describe(value, text[max(0, start - 40) : start], text[end : end + 20], paths[i] or ""))
            columns = [batch.column("id").take(pa.array(rows, pa.int64())), pa.array(starts, pa.int64()), pa.array(values, pa.string()), pa.array(features, pa.list_(pa.float64()))]
            yield pa.RecordBatch.from_arrays(columns, ["id", "start", "value", "features"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(path_col).alias("path"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"id {kind}, start long, value string, features array<double>").withColumnRenamed("id", id_col)


def train_filter(labelled: DataFrame, dictionary: DataFrame) -> PipelineModel | None:
    """A random forest from labelled findings.

    ``labelled`` has (text, source, value, secret): a finding's surroundings, the path of
    its document, the string in question and whether it is a credential. Rows whose value
    is no candidate in their text, or that hold a null, teach nothing; with no other rows
    there is no model.
    """
    rows = labelled.select(F.struct("value", F.col("secret").cast("double").alias("secret")).alias("label"), "text", "source").dropna()
    known = find_candidates(rows, dictionary, "label").where("label.value = value and label.secret is not null")
    columns = [F.col("features")[i].alias(name) for i, name in enumerate(FEATURES)]
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="vector")
    # Training reads its rows once for each level of the trees.
    known = known.select(F.col("label.secret").alias("secret"), *columns)
    known = SharedTables(labelled.sparkSession).store("labelled", known)
    if known.isEmpty():
        return None
    table = assembler.transform(known)
    forest = RandomForestClassifier(featuresCol="vector", labelCol="secret", numTrees=TREES, maxDepth=DEPTH, seed=1)
    return PipelineModel([assembler, forest.fit(table)])


def scan_secrets(docs: DataFrame, model: PipelineModel | None, dictionary: DataFrame, least: float = 0.5, id_col: str = "doc_id") -> DataFrame:
    """(id_col, start, length, value, probability) of every credential found in ``docs``.

    ``start`` counts characters from 0. A document may give several rows or none; a null or
    empty text gives none, and repeated rows repeat their findings. Other columns than
    id, text and source are ignored. Without a model every candidate is as likely as not.
    """
    found = find_candidates(docs, dictionary, id_col)
    columns = [F.col("features")[i].alias(name) for i, name in enumerate(FEATURES)]
    judged = found.select(F.col(id_col).alias("_id"), "start", "value", *columns)
    chance = F.lit(0.5)
    if model:
        judged, chance = model.transform(judged), vector_to_array("probability")[1]
    return judged.select(F.col("_id").alias(id_col), "start", F.length("value").alias("length"), "value", chance.alias("probability")).where(F.col("probability") >= least)
