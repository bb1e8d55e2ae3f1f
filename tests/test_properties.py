"""Properties checked against brute force on small generated inputs."""

from __future__ import annotations

import random
from collections import defaultdict

from helpers import line_table, word_table
from hypothesis import given, settings
from hypothesis import strategies as st

from wordmill.operators.edit_distance import Shortlists, _plain_distance
from wordmill.operators.spelling import nearest_entries
from wordmill.plans import sentiment


@settings(max_examples=60, deadline=None)
@given(
    st.lists(st.text(alphabet="abcy'-é", max_size=12), min_size=1, max_size=12),
    st.one_of(
        st.lists(st.text(alphabet="abcyé", max_size=32), min_size=0, max_size=15),
        st.lists(st.text(alphabet="abcyé", max_size=70), min_size=0, max_size=15),
    ),
)
def test_kernel_equals_dynamic_program(words, entries):
    search = Shortlists(entries)
    got, any_closest = search.nearest(words), search.nearest(words, lowest=False)
    assert [(w, d) for w, _, d in got] == [(w, d) for w, _, d in any_closest]
    assert all(d is None or _plain_distance(w, m) == d for w, m, d in any_closest)
    for w, match, dist in got:
        if not entries:
            assert (match, dist) == ("", None)
            continue
        best = min((_plain_distance(w, e), e) for e in set(entries))
        assert (dist, match) == best


def test_very_long_words_and_entries():
    entries = ["", "a" * 400, "b" * 64, "abc"]
    got = Shortlists(entries).nearest(["a" * 900, "b" * 70, "", "c" * 300])
    assert got == [("", "", 0), ("a" * 900, "a" * 400, 500), ("b" * 70, "b" * 64, 6), ("c" * 300, "abc", 299)]


def test_nearest_entries_equals_brute_force(spark):
    rnd = random.Random(5)
    # Made-up words and entries: short random strings, a long entry, a non-ASCII entry,
    # the empty entry, and near misses at distance 1.
    entries = sorted({"".join(rnd.choice("abcde") for _ in range(rnd.randint(1, 7))) for _ in range(150)})
    entries += ["", "é" * 3 + "abc", "a" * 70]
    words = sorted({"".join(rnd.choice("abcdef") for _ in range(rnd.randint(1, 9))) for _ in range(300)})
    words += [e + "f" for e in entries[:20]] + [e[1:] for e in entries[:20] if len(e) > 1]
    got = nearest_entries(
        spark.createDataFrame([(w,) for w in words], "word string"),
        spark.createDataFrame([(e,) for e in entries], "word string"),
        words_per_task=60,
    ).collect()
    assert len(got) == len(set(words))
    for r in got:
        assert (r.distance, r.match) == min((_plain_distance(r.word, e), e) for e in entries), r.word


def test_nearest_with_empty_dictionary(spark):
    got = nearest_entries(
        spark.createDataFrame([("abc",), ("x",)], "word string"), spark.createDataFrame([], "word string"), words_per_task=1
    ).collect()
    assert {(r.word, r.match, r.distance) for r in got} == {("abc", "", None), ("x", "", None)}


def test_results_do_not_depend_on_partitioning(spark):
    rnd = random.Random(9)
    vocab = ["good", "bad", "fine", "awful", "meh", "ok", "odd"]
    # Made-up feed lines built from a few words.
    lines = [f"t|{i}|u|n||||||" + " ".join(rnd.choice(vocab) for _ in range(rnd.randint(0, 6))) for i in range(400)]
    good, bad = word_table(spark, ["good", "fine", "ok", "odd"]), word_table(spark, ["bad", "awful", "odd"])
    one = line_table(spark, lines).coalesce(1)
    many = line_table(spark, lines).repartition(9)
    a = {tuple(r) for r in sentiment.sentiment_counts(one, good, bad).collect()}
    b = {tuple(r) for r in sentiment.sentiment_counts(many, good, bad).collect()}
    assert a == b


def test_polarity_propagation_equals_pairwise_definition(spark, scratch_dir):
    from helpers import write_tables

    from wordmill.plans.models import propagate_word_polarity

    rnd = random.Random(3)
    vocab = ["good", "bad", "w1", "w2", "w3", "w4", "w5", "solo"]
    texts = [" ".join(rnd.choice(vocab[:-1]) for _ in range(rnd.randint(1, 5))) for _ in range(60)] + ["solo"]
    # Made-up feed lines.
    lines = [f"t|{i}|u|n||||||{t}" for i, t in enumerate(texts)]
    folder = write_tables(scratch_dir, tweet_lines=line_table(spark, lines), good_words=word_table(spark, ["good"]),
                          bad_words=word_table(spark, ["bad"]))
    got = {r.word: (r.seed, r.polarity) for r in propagate_word_polarity(spark, folder, iterations=4).collect()}

    c = defaultdict(int)
    for t in texts:
        ws = sorted(set(t.split()))
        for a in ws:
            for b in ws:
                if a != b:
                    c[(a, b)] += 1
    linked = {a for a, _ in c}
    seeds = {"good": 1.0, "bad": -1.0}
    p = {w: seeds.get(w, 0.0) for w in linked}
    for _ in range(4):
        nxt = {}
        for w in linked:
            if w in seeds:
                nxt[w] = seeds[w]
                continue
            num = sum(n * p[u] for (a, u), n in c.items() if a == w)
            den = sum(n for (a, u), n in c.items() if a == w)
            nxt[w] = num / den
        p = nxt
    assert set(got) == linked
    for w in linked:
        assert got[w][0] == (w in seeds)
        assert abs(got[w][1] - p[w]) < 1e-9, w
