"""Passages held by earlier documents against a search of every 50-byte string."""

import hashlib
import random

import numpy as np

from wordmill.llm import repeated_passages
from wordmill.llm.repeated_passages import CommonPassages, document_passages, equal_passages, shared_keys, without_repeated_passages


def search(rows):
    first, out = {}, {}
    texts = {i: (t or "").encode() for i, t in rows if i is not None}
    for i in sorted(texts):
        b = texts[i]
        gone = bytearray(len(b))
        strings = {b[p : p + 50] for p in range(len(b) - 49)}
        for p in range(len(b) - 49):
            if b[p : p + 50] in first:
                gone[p : p + 50] = b"\1" * 50
        for s in strings:
            first.setdefault(s, i)
        spans = sum(1 for p in range(len(b)) if gone[p] and (p == 0 or not gone[p - 1]))
        out[i] = (len(b), sum(gone), spans, bytes(c for c, g in zip(b, gone) if not g))
    return out


def corpus():
    rng = random.Random(9)
    word = lambda: "".join(rng.choice("abcdé") for _ in range(rng.randrange(1, 7)))
    text = lambda n: " ".join(word() for _ in range(n))
    passages = [text(n) for n in (9, 11, 12, 13, 14, 15, 20, 60, 200)]
    rows = []
    for i in range(150):
        parts = [text(rng.randrange(25))]
        for _ in range(rng.randrange(4)):
            p = rng.choice(passages)
            a = rng.randrange(10)
            parts += [p[a : len(p) - rng.randrange(10)], text(rng.randrange(12))]
        rows.append(rng.choice([" ", "\n"]).join(parts))
    rows += rows[3:9] + ["a" * 300, "a" * 49, "a" * 50, "ab" * 100, "ba" * 90, "", None, "x" * 60000, "y" + "x" * 50000, "a" * 120]
    rows = list(enumerate(rows))
    rng.shuffle(rows)
    return rows


def test_matches_search(spark, monkeypatch, scratch_dir):
    rows = corpus()
    expected = search(rows)
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "doc_id long, text string, keys int, id string").repartition(5)
    # Default sizes, many small tasks, and then also with most shared keys taken for common.
    for size, common in ((repeated_passages.SORT_BYTES, repeated_passages.COMMON), (3000, repeated_passages.COMMON), (3000, 3)):
        monkeypatch.setattr(repeated_passages, "COMMON", common)
        monkeypatch.setattr(repeated_passages, "SORT_BYTES", size)
        monkeypatch.setattr(repeated_passages, "KEY_BYTES", size)
        got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in without_repeated_passages(docs).collect()}
        assert got == expected
    assert sum(e[1] for e in expected.values()) > 5000
    docs.write.parquet(f"{scratch_dir}/documents.parquet")
    for r in document_passages(spark, scratch_dir).collect():
        assert r.kept_sha256 == hashlib.sha256(expected[r.doc_id][3]).hexdigest()


def test_odd_rows(spark):
    text = "the same passage of well over fifty bytes in every row of it"
    docs = spark.createDataFrame([(None, text), (4, text), (4, text), (7, text)], "doc_id long, text string")
    assert sorted((str(r.doc_id), r.n_removed) for r in without_repeated_passages(docs).collect()) == [("4", 0), ("4", 0), ("7", len(text)), ("None", 0)]
    assert without_repeated_passages(docs.limit(0)).count() == 0


def test_sort_groups_equal_passages():
    rng = np.random.default_rng(3)
    text = np.concatenate([np.tile(rng.integers(97, 99, 70, np.uint8), 12), rng.integers(97, 99, 900, np.uint8), np.zeros(8, np.uint8)])
    text[200], text[333], text[555] = 255, 0, 200
    text[700:760], text[800:860] = 0x55, 0x55
    text[731:739] = 0xAA  # every bit differs
    places = rng.permutation(len(text) - 58)
    at, heads = equal_passages(text, places)
    groups = {frozenset(places[g].tolist()) for g in np.split(at, heads[1:])} if len(at) else set()
    strings = {}
    for p in range(len(text) - 58):
        strings.setdefault(text[p : p + 50].tobytes(), set()).add(p)
    assert groups == {frozenset(s) for s in strings.values() if len(s) > 1}


def test_common_passages_send_the_smallest_document(monkeypatch):
    met = CommonPassages()
    meet = lambda hashes, docs: [x.tolist() for x in met.meet(np.array(hashes, np.uint64), np.array(docs))]
    assert meet([7, 7, 7, 8], [5, 3, 3, 9]) == [[True, False, False, False], [False, True, True, True]]
    assert meet([7, 7, 8], [4, 2, 9]) == [[True, False, False], [False, True, False]]
    monkeypatch.setattr(repeated_passages, "REMEMBERED", 1)
    assert meet([7], [6]) == [[True], [False]]
    assert meet([7], [6]) == [[False], [True]]


def test_phrase_in_every_document(spark, monkeypatch):
    """The phrase gives common keys, whose passages are dealt singly; results stay the same."""
    monkeypatch.setattr(repeated_passages, "COMMON", 50)
    rng = random.Random(4)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(60))
    rows = [(i, f"{word()} a sentence of fifty-three bytes that many texts share {word()}") for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    assert shared_keys(docs.withColumnRenamed("doc_id", "id"), 3).where("n_docs >= 50").count() > 0
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in without_repeated_passages(docs).collect()}
    assert got == search(rows) and sum(r[1] > 50 for r in got.values()) == 599
