"""Counts and base scores against plain Python; the class model must beat them on held-out text."""

import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from wordmill.llm import class_model
from wordmill.llm.class_model import document_scores, exchange_clusters, score_texts


def tokens(text):
    lower = "".join(c.lower() if c.isascii() else c for c in text or "")
    return [*re.findall(r"[^\x20\x09-\x0D]+", lower), None]


def corpus():
    """Sentences of two made-up languages whose words alternate between two kinds."""
    rng = random.Random(8)
    kinds = [[[f"{s}{a}{b}{e}" for a in "bdfgk" for b in "aeiou"] for s, e in pair] for pair in ((("x", "ing"), ("y", "ed")), (("é", "ung"), ("ö", "heit")))]
    rows = []
    for i in range(400):
        language = kinds[i % 2]
        rows.append((i, " ".join(rng.choice(language[k % 2]) for k in range(rng.randrange(5, 60)))))
    return rows + [(400, None), (401, ""), (402, " \n"), (403, "never seen Words " * 3), (404, "XbaING " * 30000)]


@pytest.mark.parametrize("share", [class_model.CARRIED_SHARE, 0.006])
def test_scores(spark, scratch_dir, monkeypatch, share):
    monkeypatch.setattr(class_model, "CARRIED_SHARE", share)
    monkeypatch.setattr(class_model, "OWN_WORDS", 15)
    rows = corpus()
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, n int").repartition(3)
    docs.write.parquet(f"{scratch_dir}/documents.parquet")
    held = {i: zlib.crc32(str(i).encode()) % 5 == 1 for i, _ in rows}
    c = Counter(t for i, text in rows if not held[i] for t in tokens(text))
    n = sum(c.values())
    got = {r.doc_id: r for r in document_scores(spark, scratch_dir).collect()}
    assert len(got) == len(rows)
    for i, text in rows:
        r, own = got[i], tokens(text)
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (held[i], len(own), sum(c[t] > 0 for t in own), n)
        base = sum(math.log10((c[t] + 0.5) / (n + 0.5 * (len(c) + 1))) for t in own)
        assert r.base_score == pytest.approx(base, rel=1e-9)
    unseen = [r for i, r in got.items() if held[i] and i < 400]
    assert sum(r.score for r in unseen) > 0.85 * sum(r.base_score for r in unseen)


def ending(hasher, token):
    """The hash of a token and the number of its ending."""
    found = class_model.Tokens.of(hasher, pa.array([token or ""]))
    return found.hashes[0], found.endings[0]


@pytest.mark.parametrize("share", [class_model.CARRIED_SHARE, 0.006])
def test_scores_equal_plain_python(spark, monkeypatch, share):
    """With the learnt classes, every probability follows from counts over the training text."""
    monkeypatch.setattr(class_model, "CARRIED_SHARE", share)
    monkeypatch.setattr(class_model, "OWN_WORDS", 15)
    monkeypatch.setattr(class_model, "TASK_WORDS", 40)
    rows = corpus()
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    train_on = "doc_id % 3 > 0"
    model, known = class_model.train(docs.where(train_on).select("text"), class_model.SharedTables(spark))
    learnt = {np.int64(r.word).view(np.uint64): (r.n, r.label) for r in known.collect()}
    hasher = class_model.WordHasher(class_model.SPACED)
    words = {t: ending(hasher, t) for _, text in rows for t in tokens(text)}
    label = {t: int(learnt[h][1] if h in learnt else model.context.by_ending[e]) for t, (h, e) in words.items()}
    context = {t: int(model.context.labels(class_model.Tokens(np.array([h]), np.array([e]), None))[0]) for t, (h, e) in words.items()}

    lists = {i: tokens(text) for i, text in rows}
    seen = Counter(t for i, own in lists.items() if i % 3 for t in own)
    assert {words[t][0]: n for t, n in seen.items()} == {h: n for h, (n, _) in learnt.items()}
    pairs = Counter((context[a], label[b]) for i, own in lists.items() if i % 3 for a, b in zip([None, *own], own))
    behind, into, total = Counter(), Counter(), sum(pairs.values())
    for (a, b), n in pairs.items():
        behind[a] += n
        into[b] += n
    kinds = Counter(label[t] for t in seen)

    def chance(a, b):
        prior = (into[label[b]] + 1) / (total + class_model.CLASSES)
        follows = (pairs[context[a], label[b]] + class_model.PRIOR_WEIGHT * prior) / (behind[context[a]] + class_model.PRIOR_WEIGHT)
        return follows * (seen[b] + 0.5) / (into[label[b]] + 0.5 * (kinds[label[b]] + 1))

    for r in score_texts(docs, train_on).collect():
        own = lists[r.doc_id]
        assert r.score == pytest.approx(sum(math.log10(chance(a, b)) for a, b in zip([None, *own], own)), rel=1e-9)


def test_probabilities_add_up_to_one(spark):
    """Over every known word and one unseen word per class, after any class."""
    texts = spark.createDataFrame([(t,) for _, t in corpus()[:200]], "text string")
    model, known = class_model.train(texts, class_model.SharedTables(spark))
    rows = known.collect()
    chance = (10 ** model.move[:, [r.label for r in rows]] * (np.array([r.n for r in rows]) + 0.5)).sum(axis=1)
    chance += (10**model.move * 0.5).sum(axis=1)
    assert chance == pytest.approx(np.ones(class_model.CLASSES))


def test_every_word_moves_to_its_like(spark, monkeypatch):
    """Words outside the first clustering, with endings that say nothing, join by their neighbours."""
    monkeypatch.setattr(class_model, "OWN_WORDS", 20)
    rng = random.Random(3)
    frequent = [[f"{k}{i}" for i in range(8)] for k in "ab"]
    rare = [["".join(rng.choice("qrstuvw") for _ in range(7)) for _ in range(100)] for _ in "ab"]
    word = lambda kind: rng.choice(frequent[kind] if rng.random() < 0.7 else rare[kind])
    texts = spark.createDataFrame([(" ".join(word(k % 2) for k in range(40)),) for _ in range(600)], "text string")
    _, known = class_model.train(texts, class_model.SharedTables(spark))
    label = {np.int64(r.word).view(np.uint64): r.label for r in known.collect()}
    hasher = class_model.WordHasher(class_model.SPACED)
    classes = [{label[ending(hasher, w)[0]] for w in words if ending(hasher, w)[0] in label} for words in rare]
    assert not classes[0] & classes[1]


def test_clusters_find_words_that_keep_together():
    pairs = np.random.default_rng(1).integers(0, 3, (20, 20)).astype(float)
    pairs[:10, :10] += np.arange(30, 40)
    pairs[10:, 10:] += np.arange(50, 60)
    label = exchange_clusters(pairs, classes=2)
    assert len(set(label[:10])) == len(set(label[10:])) == 1 and label[0] != label[10]


def test_empty_and_odd_rows(spark):
    docs = spark.createDataFrame([(None, "a b"), (1, "a"), (1, "a")], "doc_id long, text string")
    assert {(r.doc_id, r.n_tokens) for r in score_texts(docs, "true").collect()} == {(None, 3), (1, 4)}
    assert score_texts(docs.limit(0), "true").count() == 0
    assert all(r.n_known == 0 for r in score_texts(docs, "false").collect())
