"""Near-duplicate groups against a comparison of all pairs."""

import random
import re

import numpy as np

from wordmill.llm import near_duplicates
from wordmill.llm.near_duplicates import near_duplicate_documents, near_duplicate_groups
from wordmill.llm.words import SPACED, WordHasher


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if c.isascii() else c for c in text or ""))
    if 0 < len(words) < 5:
        return {tuple(words)}
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)}


def all_pairs(rows):
    sets = [(i, shingles(t)) for i, t in rows if i is not None]
    group = {i: i for i, _ in sets}
    for k, (i, s) in enumerate(sets):
        for j, t in sets[:k]:
            if s and t and 100 * len(s & t) >= 75 * len(s | t) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = {n: low if g == high else g for n, g in group.items()}
    return group


def corpus():
    rng = random.Random(3)
    words = [f"w{i}" for i in range(400)] + ["É", "Zoë", "x.y"]
    rows = []
    for base in range(25):
        edits = 25 if base % 5 else 9  # every fifth family lies about the limit
        text = [rng.choice(words) for _ in range(rng.choice([3, 8, 60, 200] if base % 5 else [200]))]
        for _ in range(rng.choice([1, 2, 6, 12] if base % 5 else [25])):
            copy = list(text)
            for _ in range(rng.randrange(0, 1 + len(copy) // edits)):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            rows.append((rng.choice([" ", "\n", "\t "]).join(copy)).upper() if rng.random() < 0.2 else " ".join(copy))
    rows += ["", None, "   \n", "one", "ONE", "one two", "long " * 40000, "long " * 39000, "a b c d e", "a b c d e a b c d e"]
    rng.shuffle(rows)
    out = [(i * 3, t) for i, t in enumerate(rows)]
    return out + [out[5], out[5], (None, "one")]


def test_groups_match_all_pairs(spark, monkeypatch):
    rows = corpus()
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "doc_id long, text string, n int, component string")
    expected = all_pairs(rows)
    # Small blocks make every family a large one.
    for block, ids in ((near_duplicates.BLOCK, near_duplicates.BROADCAST_IDS), (3, 0)):
        monkeypatch.setattr(near_duplicates, "BLOCK", block)
        monkeypatch.setattr(near_duplicates, "BROADCAST_IDS", ids)
        got = near_duplicate_groups(docs).collect()
        assert len(got) == len(rows)
        assert {r.doc_id: r.component_id for r in got if r.doc_id is not None} == expected
    sizes = {i: len(shingles(t)) for i, t in rows}
    for r in got:
        assert r.n_shingles == sizes[r.doc_id]
        assert r.kept == (r.doc_id is None or r.doc_id == r.component_id)


def test_query_and_empty_table(spark, scratch_dir):
    docs = spark.createDataFrame([(2, "a b c d e f"), (1, "A b c d e f")], "doc_id long, text string")
    docs.write.parquet(f"{scratch_dir}/documents.parquet")
    rows = near_duplicate_documents(spark, scratch_dir).collect()
    assert {(r.doc_id, r.component_id, r.kept) for r in rows} == {(1, 1, True), (2, 1, False)}
    assert near_duplicate_groups(docs.limit(0)).count() == 0


def test_words_do_not_cross_rows():
    raw = np.frombuffer("ab cdÉ e".encode(), np.uint8)
    hashes, first = WordHasher(SPACED).words(raw, np.array([0, 1, 1, 4, len(raw)]))
    assert len(hashes) == 5 and first.tolist() == [0, 1, 1, 3, 5]
