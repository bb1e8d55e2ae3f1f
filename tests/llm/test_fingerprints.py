"""Fingerprints: equal and similar texts, and an exact search within the radius."""

import random

from pyspark.sql import functions as F

from wordmill.llm.fingerprints import RADIUS, as_text, close_fingerprints, likeness, simhash


def test_equal_texts_and_odd_rows(spark):
    words = [f"word{i}" for i in range(500)]
    rng = random.Random(2)
    text = " ".join(rng.choice(words) for _ in range(300))
    near = text.replace("word7 ", "other ")
    rows = [(1, text), (2, text.upper().replace(" ", "\n")), (3, near), (4, " ".join(rng.choice(words) for _ in range(300))), (5, None), (6, ""), (7, text), (7, text), (None, "x"), (8, "lengthyword " * 100000)]
    docs = spark.createDataFrame([(*r, 1, 2) for r in rows], "doc_id long, text string, weight int, term int")
    got = simhash(docs, "doc_id").withColumn("fingerprint", as_text(F.col("bits0"), F.col("bits1")))
    prints = {r.doc_id: (r.bits0, r.bits1) for r in got.collect()}
    assert len(prints) == 9 and got.count() == 9
    assert prints[1] == prints[2] == prints[7]
    assert prints[5] == prints[6] == (0, 0)
    assert all(len(r.fingerprint) == 32 for r in got.collect())
    mine = got.where("doc_id = 1").select(F.col("bits0").alias("a"), F.col("bits1").alias("b"))
    alike = {r.doc_id: r.x for r in got.crossJoin(mine).select("doc_id", likeness([F.col("bits0"), F.col("bits1")], [F.col("a"), F.col("b")]).alias("x")).collect()}
    assert alike[1] == 1.0 and alike[3] > 0.9 > 0.75 > alike[4]
    assert simhash(docs.limit(0), "doc_id").count() == 0


def test_search_finds_every_close_fingerprint(spark):
    rng = random.Random(4)
    signed = lambda x: x - (1 << 64) if x >> 63 else x
    base = [rng.getrandbits(128) for _ in range(20)]
    values = {b ^ sum(1 << p for p in rng.sample(range(128), rng.randrange(6))) for b in base for _ in range(15)} | {0, 1, (1 << 128) - 1}
    split = lambda v: (signed(v & (1 << 64) - 1), signed(v >> 64))
    table = spark.createDataFrame([(*split(v), 1) for v in values] + [(None, 3, 1)], "bits0 long, bits1 long, key int")
    asked = spark.createDataFrame([split(v) for v in base + [0]] * 2, "bits0 long, bits1 long")
    for radius, blocks in ((3, 5), (2, 3), (0, 1)):
        got = {((r.query0, r.query1), (r.bits0, r.bits1), r.distance) for r in close_fingerprints(asked, table, radius, blocks).collect()}
        want = {(split(q), split(v), (q ^ v).bit_count()) for q in base + [0] for v in values if (q ^ v).bit_count() <= radius}
        assert got == want


def test_search_reaches_near_copies(spark):
    """Up to the standard radius every fingerprint is found, wherever its bits differ."""
    rng = random.Random(6)
    signed = lambda x: x - (1 << 64) if x >> 63 else x
    split = lambda v: (signed(v & (1 << 64) - 1), signed(v >> 64))
    base = [rng.getrandbits(128) for _ in range(5)]
    values = {b ^ sum(1 << p for p in rng.sample(range(128), n)) for b in base for n in range(25) for _ in range(20)}
    table, asked = (spark.createDataFrame([split(v) for v in x], "bits0 long, bits1 long") for x in (values, base))
    got = [((r.query0, r.query1), (r.bits0, r.bits1), r.distance) for r in close_fingerprints(asked, table).collect()]
    want = {(split(q), split(v), (q ^ v).bit_count()) for q in base for v in values if (q ^ v).bit_count() <= RADIUS}
    assert len(got) == len(want) and set(got) == want and RADIUS >= 16


def test_near_copies_are_close(spark):
    """A text with one changed word in fifty is found from the original."""
    rng = random.Random(7)
    words = [rng.choice("bdfgklmn") + "".join(rng.choices("aeiourst", k=rng.randrange(2, 9))) for _ in range(400)]
    changed = [f"other{i}" if i % 50 == 0 else w for i, w in enumerate(words)]
    prints = simhash(spark.createDataFrame([(1, " ".join(words)), (2, " ".join(changed))], "doc_id long, text string"), "doc_id")
    assert close_fingerprints(prints.where("doc_id = 1"), prints).count() == 2
