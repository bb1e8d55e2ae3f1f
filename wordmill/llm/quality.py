"""Judging documents by their text and by the site they come from.

A classifier learnt from labelled documents turns each text into evidence. Its judgements on
all documents of a site say how often that site offends; a site with few documents is drawn
towards its host, and a host towards the whole collection, as far as the spread between
them justifies (hierarchical empirical Bayes). Evidence and site together give the
probability that a document is of low quality or toxic.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from wordmill.llm.batches import sliced, utf8_buffer
from wordmill.llm.words import ALPHANUMERIC, WordHasher, mix
from wordmill.operators.shared_tables import SharedTables
from wordmill.plans.tables import table

FAULTS = ("low_quality", "toxic")
MAX_LABELLED = 10_000  # labelled documents that the classifier learns from
MAX_STEMS = 400
STEM_BYTES = 6
LEAST_Z = 5.0
BROADCAST_SITES = 200_000
SLICE_BYTES = 512 << 10


def _stems(hasher: WordHasher, raw: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For every word its row, a hash of the word's start, and a hash of the whole word."""
    words, starts, ends = hasher.located(raw, offsets)
    code = np.zeros(len(words), np.uint64)
    for k in range(STEM_BYTES):
        value = hasher.kind.values[raw[np.minimum(starts + k, max(len(raw) - 1, 0))]] if len(words) else code
        code = mix(code + np.where(starts + k < ends, value, np.uint64(k)))
    return np.searchsorted(offsets, starts, side="right") - 1, code, words


def _shapes(raw: np.ndarray, offsets: np.ndarray, row: np.ndarray, words: np.ndarray) -> np.ndarray:
    """How each text is written, whatever its language: shares of kinds of characters, word
    lengths, and how many of its words are repeats."""
    rows = len(offsets) - 1
    size = np.maximum(np.diff(offsets), 1)
    kinds = [(raw >= 65) & (raw <= 90), (raw >= 48) & (raw <= 57), raw == 10, raw == 32, raw >= 128]
    kinds += [(raw == c) for c in b".,|!"] + [(raw > 32) & (raw < 127) & ~ALPHANUMERIC.inside[np.arange(256)][raw] & ~((raw >= 65) & (raw <= 90))]
    shares = []
    for kind in kinds:
        sums = np.concatenate([[0], np.cumsum(kind)])
        shares.append((sums[offsets[1:]] - sums[offsets[:-1]]) / size)
    count = np.bincount(row, minlength=rows)
    order = np.lexsort((words, row))
    again = (row[order][1:] == row[order][:-1]) & (words[order][1:] == words[order][:-1])
    repeats = np.bincount(row[order][1:][again], minlength=rows) / np.maximum(count, 1)
    shape = np.stack([*shares, repeats], axis=1)
    return np.hstack([np.sqrt(shape), shape, np.log1p(count)[:, None] / 10, (repeats * np.log1p(count) / 10)[:, None]])


@dataclass
class Classifier:
    """Linear evidence from word starts and shapes, for each fault."""

    stems: np.ndarray
    center: np.ndarray
    scale: np.ndarray
    weights: np.ndarray  # one column for each fault; the last row is the constant

    @staticmethod
    def counts(stems: np.ndarray, row: np.ndarray, code: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Rows, stems and damped counts of the known stems in each text."""
        at = np.minimum(np.searchsorted(stems, code), max(len(stems) - 1, 0))
        known = stems[at] == code if len(stems) else np.zeros(len(code), bool)
        pair, n = np.unique(row[known] * max(len(stems), 1) + at[known], return_counts=True)
        return pair // max(len(stems), 1), pair % max(len(stems), 1), np.log1p(n)

    def evidence(self, hasher: WordHasher, column: pa.Array) -> np.ndarray:
        """The log odds of each fault against even odds, from the text alone."""
        raw, offsets = utf8_buffer(column)
        row, code, words = _stems(hasher, raw, offsets)
        out = (_shapes(raw, offsets, row, words) - self.center) / self.scale @ self.weights[len(self.stems) : -1] + self.weights[-1]
        at, stem, n = self.counts(self.stems, row, code)
        for k in range(out.shape[1]):
            out[:, k] += np.bincount(at, n * self.weights[stem, k], len(out))
        return np.clip(out, -30, 30)


def _logistic(x: np.ndarray, y: np.ndarray, penalty: np.ndarray) -> np.ndarray:
    """Penalised logistic regression by Newton steps; the two classes weigh the same."""
    share = min(max(y.mean(), 1e-9), 1 - 1e-9)
    rows = np.where(y, 0.5 / share, 0.5 / (1 - share))
    w = np.zeros(x.shape[1])
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (rows * (y - p)) - penalty * w
        step = np.linalg.solve((x * (rows * np.maximum(p * (1 - p), 1e-6))[:, None]).T @ x + np.diag(penalty), slope)
        w += np.clip(step, -3, 3)
        if np.abs(step).max() < 1e-4:
            break
    return w


def fit_classifier(texts: pa.ChunkedArray, faults: np.ndarray) -> Classifier:
    """Learn from labelled texts; ``faults`` has a column of 0 and 1 for each fault.

    A fault that no text (or every text) has gets no evidence at all.
    """
    hasher = WordHasher(ALPHANUMERIC)
    parts, shapes = [], []
    for at in range(0, len(texts), 250):
        raw, offsets = utf8_buffer(pa.array(texts.slice(at, 250).to_pylist(), pa.string()))
        row, code, words = _stems(hasher, raw, offsets)
        shapes.append(_shapes(raw, offsets, row, words))
        order = np.lexsort((code, row))
        row, code = row[order], code[order]
        heads = np.flatnonzero(np.concatenate([[True], (row[1:] != row[:-1]) | (code[1:] != code[:-1])])) if len(row) else row
        parts.append(((row[heads] + at).astype(np.int32), code[heads], np.log1p(np.diff(np.append(heads, len(row)))).astype(np.float32)))
    row, code, n = (np.concatenate(p) for p in zip(*parts))
    del parts
    stems = np.unique(code)
    which = np.searchsorted(stems, code).astype(np.int32)
    del code
    total, squares = np.bincount(which, n), np.bincount(which, n * n)
    chosen = np.zeros(0, np.int64)
    for y in faults.T:
        if 0 < y.sum() < len(y):
            # How far the stem's mean among faulty texts lies from its mean in all, in standard errors.
            own = np.bincount(which, n * y[row]) / y.sum()
            mean = total / len(y)
            z = (own - mean) / np.sqrt((squares / len(y) - mean**2 + 1 / len(y)) / y.sum())
            best = np.argsort(-z)[: MAX_STEMS // len(faults.T)]
            chosen = np.union1d(chosen, best[z[best] > LEAST_Z])
    shape = np.concatenate(shapes)
    center, scale = shape.mean(axis=0), shape.std(axis=0) + 1e-3
    x = np.zeros((len(texts), len(chosen) + shape.shape[1] + 1))
    place = np.full(len(stems), -1)
    place[chosen] = np.arange(len(chosen))
    known = place[which] >= 0
    x[row[known], place[which[known]]] = n[known]
    x[:, len(chosen) : -1] = (shape - center) / scale
    x[:, -1] = 1
    penalty = np.concatenate([np.full(len(chosen), 0.3), np.full(shape.shape[1], 1.0), [1e-6]])
    weights = [_logistic(x, y, penalty) if 0 < y.sum() < len(y) else np.zeros(x.shape[1]) for y in faults.T]
    return Classifier(stems[chosen], center, scale, np.stack(weights, axis=1))


def with_evidence(docs: DataFrame, classifier: Classifier, text_col: str = "text") -> DataFrame:
    """``docs`` with an ``_evidence_<fault>`` column for each fault."""
    shared = docs.sparkSession.sparkContext.broadcast(classifier)
    names = [f"_evidence_{f}" for f in FAULTS]
    schema = StructType([*docs.schema.fields, *[StructField(n, DoubleType()) for n in names]])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher(ALPHANUMERIC)
        for batch in sliced(batches, text_col, SLICE_BYTES):
            found = shared.value.evidence(hasher, batch.column(text_col))
            yield pa.RecordBatch.from_arrays([*batch.columns, *[pa.array(e) for e in found.T]], [*batch.schema.names, *names])

    return docs.mapInArrow(run, schema)


def _strength(sites: DataFrame, fault: str, mean: str) -> float:
    """How many documents the mean above is worth, from the spread of the sites around it.

    The variance between sites is what their spread exceeds that of chance by; with none
    left the mean counts for everything, and at least for one document.
    """
    n, rate = F.col("n"), F.col(fault) / F.col("n")
    chance = F.col(mean) * (1 - F.col(mean))
    spread, by_chance, total, squares, inner = sites.agg(
        F.sum(n * (rate - F.col(mean)) ** 2), F.sum(chance), F.sum(n), F.sum(n * n), F.sum(n * chance)
    ).first()
    if not total:
        return 1.0
    between = (spread - by_chance) / max(total - squares / total, 1.0)
    return float(np.clip(inner / total / max(between, 1e-9) - 1, 1.0, 1e6))


def site_rates(judged: DataFrame, tables: SharedTables) -> DataFrame:
    """(_host, _path, prior and weight of each fault), from all documents of all sites.

    ``judged`` has _host, _path and a probability column for each fault.
    """
    sums = [F.count(F.lit(1)).alias("n"), *[F.sum(f).alias(f) for f in FAULTS]]
    paths = tables.store("paths", judged.groupBy("_host", "_path").agg(*sums))
    hosts = paths.groupBy("_host").agg(F.sum("n").alias("n"), *[F.sum(f).alias(f) for f in FAULTS])
    total = hosts.agg(F.sum("n"), *[F.sum(f) for f in FAULTS]).first()
    means = {f: (s or 0.0) / (total[0] or 1) for f, s in zip(FAULTS, total[1:])}
    hosts = hosts.select("*", *[F.lit(means[f]).alias(f"_mean_{f}") for f in FAULTS])
    for f in FAULTS:
        k = _strength(hosts, f, f"_mean_{f}")
        hosts = hosts.withColumn(f"_host_{f}", (F.col(f) + k * F.col(f"_mean_{f}")) / (F.col("n") + k))
    hosts = hosts.select("_host", *[f"_host_{f}" for f in FAULTS])
    sites = tables.store("sites", paths.join(hosts, "_host"))
    strengths = {f: _strength(sites, f, f"_host_{f}") for f in FAULTS}
    return sites.select(
        "_host",
        "_path",
        F.col("n").alias("_n"),
        *[F.col(f).alias(f"_sum_{f}") for f in FAULTS],
        *[F.col(f"_host_{f}") for f in FAULTS],
        *[F.lit(strengths[f]).alias(f"_k_{f}") for f in FAULTS],
    )


def _sigmoid(x: Column) -> Column:
    return 1 / (1 + F.exp(-x))


def judge_documents(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", site_col: str = "source"
) -> DataFrame:
    """``docs`` with the probabilities ``low_quality`` and ``toxic``, and ``rejected``.

    ``labels`` has (id_col, quality, toxic), each 0 or 1; rows with a null are not used. At
    most MAX_LABELLED labelled documents, picked by a hash of the id, train the classifier.
    A site is a host and the first part of a path (``host/path/...``); documents without one
    form a site of their own. Every row stays, repeated rows too; a null text counts as
    empty. Without usable labels no document is rejected. Columns of ``docs`` with the names
    of new ones are replaced.
    """
    tables = SharedTables(docs.sparkSession)
    docs = docs.drop(*FAULTS, "rejected")
    known = labels.select(id_col, "quality", "toxic").dropna().orderBy(F.xxhash64(id_col), id_col).limit(MAX_LABELLED)
    sample = docs.select(id_col, F.col(text_col).alias("text")).join(F.broadcast(known), id_col).toArrow()
    faults = np.stack([1 - sample.column("quality").to_numpy(), sample.column("toxic").to_numpy()], axis=1).astype(float)
    if not len(faults):
        return docs.select("*", *[F.lit(0.0).alias(f) for f in FAULTS], F.lit(False).alias("rejected"))
    classifier = fit_classifier(sample.column("text"), faults)
    del sample
    base = dict(zip(FAULTS, np.log((faults.sum(axis=0) + 0.5) / (len(faults) - faults.sum(axis=0) + 0.5))))

    address = F.regexp_replace(F.coalesce(F.col(site_col), F.lit("")), r"^\w+://", "")
    # The given columns travel as one, so that their names cannot meet those used here.
    given = F.struct(*[c for c in docs.columns if c != text_col]).alias("given")
    rows = docs.select(given, F.col(text_col).alias("text"), F.split(address, "/")[0].alias("_host"), F.coalesce(F.get(F.split(address, "[/?#]"), F.lit(1)), F.lit("")).alias("_path"))
    seen = with_evidence(rows, classifier)
    alone = {f: _sigmoid(F.col(f"_evidence_{f}") + F.lit(float(base[f]))) for f in FAULTS}
    rates = site_rates(seen.select("_host", "_path", *[alone[f].alias(f) for f in FAULTS]), tables)
    side = F.broadcast(rates) if rates.count() <= BROADCAST_SITES else rates.hint("shuffle_hash")
    judged = seen.join(side, ["_host", "_path"])
    out = []
    for f in FAULTS:
        # The document's own probability is taken out of its site's before they are combined.
        others = F.greatest(F.col(f"_sum_{f}") - alone[f], F.lit(0.0))
        prior = (others + F.col(f"_k_{f}") * F.col(f"_host_{f}")) / (F.col("_n") - 1 + F.col(f"_k_{f}"))
        prior = F.least(F.greatest(prior, F.lit(1e-6)), F.lit(1 - 1e-6))
        out.append(_sigmoid(F.col(f"_evidence_{f}") + F.log(prior / (1 - prior))).alias(f))
    judged = judged.select(*[F.col("text").alias(c) if c == text_col else F.col("given")[c].alias(c) for c in docs.columns], *out)
    return judged.withColumn("rejected", F.greatest(*FAULTS) > 0.5)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The probabilities of every document of being of low quality or toxic."""
    judged = judge_documents(table(spark, folder, "documents"), table(spark, folder, "labels"))
    return judged.select("doc_id", "source", *FAULTS, "rejected")
