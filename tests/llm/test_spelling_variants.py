"""Spelling variants equal a comparison of all words with each other."""

import random
import re
from collections import Counter

from wordmill.llm import spelling_variants as variants


def one_edit(a, b):
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    long, short = (a, b) if len(a) > len(b) else (b, a)
    return any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def brute_force(counts, min_length=5, min_count=3):
    words = {w: n for w, n in counts.items() if len(w) >= min_length and n >= min_count}
    near = {w: [v for v in words if one_edit(w, v)] for w in words}
    best = {w: min(near[w], key=lambda v: (-words[v], v), default=None) for w in words}
    form = {w: v if v is not None and words[v] >= 2 * words[w] else None for w, v in best.items()}

    def root(w):
        return w if form[w] is None else root(form[w])

    return {(w, form[w], root(w), n, len(near[w]), words.get(form[w])) for w, n in words.items()}


def test_matches_brute_force(spark, monkeypatch):
    rng = random.Random(3)
    counts = Counter()
    for _ in range(900):
        counts["".join(rng.choices("abé", k=rng.randrange(2, 10)))] += rng.choice([1, 3, 7, 20, 50, 400])
    long = "ab" * 3000
    counts |= {long: 40, long[:-1]: 9, "x" + long: 3, "c" + long[1:]: 5, "aaaaa": 64, "aaaaaa": 4, "zzzzz": 3}
    rows = [(w, n // 2, 1) for w, n in counts.items()] + [(w, n - n // 2, 2) for w, n in counts.items()]
    table = spark.createDataFrame(rows + [(None, 9, 1), ("", 9, 1)], "word string, n long, near int")
    for words_per_task in (50_000, 300):
        monkeypatch.setattr(variants.one_edit_neighbours, "__defaults__", (words_per_task,))
        got = [tuple(r) for r in variants.spelling_variants(table).collect()]
        assert len(got) == len(set(got)) and set(got) == brute_force(counts)
    assert variants.spelling_variants(table.limit(0)).count() == 0


def test_words_of_documents(spark):
    texts = ["Straße ÀB àb Ab_ab x1y don't", None, "", "é" * 9 + "×÷ İstanbul ſſ", "Word " * 50000 + "last", "same", "same"]
    docs = spark.createDataFrame([(i if i else None, t, "a", 5) for i, t in enumerate(texts)], "doc_id int, text string, word string, n int")
    got = Counter({(r.doc_id, r.word): r.n for r in variants.document_words(docs).collect()})
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    want = Counter((i or None, w.translate(lower)) for i, t in enumerate(texts) for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    assert got == want
