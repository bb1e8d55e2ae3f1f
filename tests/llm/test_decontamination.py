"""Benchmark passages against a search of every window at every place."""

import hashlib
import random
import re

from wordmill.llm import decontamination
from wordmill.llm.decontamination import benchmark_passages, contaminated_documents


def words(text):
    lower = "".join(c.lower() if c.isascii() else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def search(text, items, size=10):
    doc, hit, found = words(text), set(), set()
    for item, passage in items:
        w = words(passage)
        if item is None or not w:
            continue
        n = min(size, len(w))
        for i in range(len(w) - n + 1):
            for j in range(len(doc) - n + 1):
                if doc[j : j + n] == w[i : i + n]:
                    hit.update(range(j, j + n))
                    found.add(str(item))
    return len(doc), sorted(hit), sorted(found)


def tables():
    rng = random.Random(1)
    vocabulary = ["the"] * 20 + ["of", "é", "x1"] + [f"w{i}" for i in range(60)]
    text = lambda n: " ".join(rng.choice(vocabulary) for _ in range(n))
    items = [(i, text(rng.choice([3, 9, 10, 11, 25]))) for i in range(15)]
    items += [(15, ""), (16, None), (None, text(12)), (17, "the " * 12), (3, items[3][1]), (18, items[4][1].upper())]
    docs = []
    for i in range(60):
        passage = (rng.choice(items)[1] or "").split()
        cut = passage[rng.randrange(3) :]
        docs.append((i, text(rng.randrange(30)) + ", " + "; ".join(cut) + "\n" + text(rng.randrange(30))))
    return docs + [(60, None), (61, ""), (62, "THE-" * 30), (5, "one"), (None, items[2][1]), (63, "w1 " * 50000)], items


def test_matches_every_window(spark, monkeypatch):
    docs, items = tables()
    benchmark = spark.createDataFrame([(*r, 1) for r in items], "item_id long, text string, hits int")
    frame = spark.createDataFrame([(*r, "x") for r in docs], "doc_id long, text string, items string").repartition(3)
    expected = sorted((str(i), *search(t, items)) for i, t in docs)
    for block in (decontamination.BLOCK_CHARS, 300):
        monkeypatch.setattr(decontamination, "BLOCK_CHARS", block)
        got = benchmark_passages(frame, benchmark).collect()
        assert sorted((str(r.doc_id), r.n_words, r.hits, r.items) for r in got) == expected


def test_query_and_empty_tables(spark, scratch_dir):
    docs, items = tables()
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    frame = spark.createDataFrame(docs, "doc_id long, text string")
    frame.write.parquet(f"{scratch_dir}/documents.parquet")
    benchmark.write.parquet(f"{scratch_dir}/benchmark.parquet")
    rows = {r.doc_id: r for r in contaminated_documents(spark, scratch_dir).collect()}
    for i, text in docs:
        n, hit, found = search(text, items)
        digest = hashlib.sha256(",".join(found).encode()).hexdigest()
        assert (rows[i].n_words, rows[i].n_hit, rows[i].n_items, rows[i].items_sha256, rows[i].contaminated) == (n, len(hit), len(found), digest, bool(hit)) or i == 5
    assert benchmark_passages(frame.limit(0), benchmark).count() == 0
    assert all(not r.hits for r in benchmark_passages(frame, benchmark.limit(0)).collect())
