"""Held-out accuracy of the document judge, and the pull of a site on unclear texts."""

import random

from wordmill.llm.quality import document_quality, judge_documents

WORDS = [f"{a}{b}{c}" for a in ("ba", "co", "di", "mu", "ra") for b in ("len", "tor", "vis", "nas") for c in ("", "e", "ing", "um")]


def text(rng, kind):
    """Made-up prose; faulty texts carry symbols behind words or the invented insult ``grobnik``."""
    words = [rng.choice(WORDS) for _ in range(rng.randrange(20, 80))]
    if kind == "junk":
        return " ".join(w + rng.choice(["###", "$$$"]) for w in words)
    if kind == "toxic":
        words[3:3] = ["grobnik", "grobniks"]
    return " ".join(words).capitalize() + "."


def corpus(n=600):
    rng = random.Random(6)
    docs, labels = [], []
    for i in range(n):
        site = rng.randrange(6)
        bad = rng.random() < (0.6 if site == 0 else 0.1)
        kind = rng.choice(["junk", "toxic"]) if bad else "fine"
        docs.append((i, text(rng, kind), f"site{site}/p{i % 2}/x", "mine"))
        labels.append((i, int(kind != "junk"), int(kind == "toxic")))
    return docs, labels


DOCS = "doc_id long, text string, source string, toxic string"
LABELS = "doc_id long, quality int, toxic int"


def test_held_out_accuracy(spark):
    docs, labels = corpus()
    known = spark.createDataFrame(labels[:300] + [(10_000, 1, None)], LABELS)
    got = {r.doc_id: r for r in judge_documents(spark.createDataFrame(docs, DOCS), known).collect()}
    unseen = labels[300:]
    assert sum(got[i].rejected == (q == 0 or t == 1) for i, q, t in unseen) >= 0.97 * len(unseen)
    assert sum((got[i].toxic > 0.5) == (t == 1) for i, _, t in unseen) >= 0.97 * len(unseen)
    # An empty text says the same everywhere, so only the site moves its probability.
    odd = docs + [(2000, "", "site0/p0", ""), (2001, None, "site3/p0", ""), (2002, None, None, ""), (None, "Balen.", "new", ""), (5, docs[5][1], docs[5][2], ""), (2003, "balen " * 50000, "site1", "")]
    rows = judge_documents(spark.createDataFrame(odd, DOCS), known).collect()
    assert len(rows) == len(odd)
    by_id = {r.doc_id: r for r in rows}
    assert by_id[2000].toxic > by_id[2001].toxic


def test_columns_come_through(spark):
    docs, labels = corpus(60)
    names = ["_host", "_path", "_n", "given", "text0", "_evidence_toxic"]
    rows = [(*d[:3], *names) for d in docs]
    frame = spark.createDataFrame(rows, "doc_id long, text string, source string, " + ", ".join(f"{n} string" for n in names))
    got = judge_documents(frame, spark.createDataFrame(labels, LABELS))
    assert got.columns == [*frame.columns, "low_quality", "toxic", "rejected"]
    assert sorted(got.select(frame.columns).collect()) == sorted(frame.collect())


def test_query_and_empty_tables(spark, scratch_dir):
    docs, labels = corpus(80)
    frame, known = spark.createDataFrame(docs, DOCS), spark.createDataFrame(labels, LABELS)
    frame.write.parquet(f"{scratch_dir}/documents.parquet")
    known.write.parquet(f"{scratch_dir}/labels.parquet")
    got = document_quality(spark, scratch_dir)
    assert got.columns == ["doc_id", "source", "low_quality", "toxic", "rejected"] and got.count() == 80
    assert judge_documents(frame.limit(0), known).count() == 0
    assert not any(r.rejected for r in judge_documents(frame, known.limit(0)).collect())
