"""Each pipeline stage acts on what came before, and clean documents come through."""

import random

import corpus_pipeline

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = [a + b for a in ("ba", "co", "di", "mu", "ra", "te") for b in ("len", "tor", "vis", "nas", "pil", "gom", "der")]


def tables(spark, folder):
    """Made-up documents: junk, copies, a benchmark passage and a slogan among clean prose."""
    rng = random.Random(5)
    prose = lambda n: " ".join(rng.choice(WORDS) for _ in range(n)).capitalize() + "."
    texts, labels = {}, []
    for i in range(200):
        texts[i] = prose(60)
        if i % 4 == 3:
            texts[i] = " ".join(w + "###" for w in texts[i].split())
        elif i < 60:
            texts[i] += "\nVisit our wonderful shop today"
        labels.append((i, int(i % 4 != 3), 0))
    passage = prose(15)
    texts[300] = texts[100].replace(" ", "  ")
    texts[301] = prose(30) + " " + passage
    texts[302], texts[303] = "", None
    rows = [(i, t, "en", "site" if i < 60 else None if i == 303 else f"other{i % 3}", len(t or "")) for i, t in texts.items()]
    rows += [(None, prose(60), "en", "site", 1), rows[120], rows[120]]
    spark.createDataFrame(rows, COLUMNS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, passage), (2, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return texts


def test_stages(spark, scratch_dir):
    texts = tables(spark, scratch_dir)
    docs, seen = spark.read.parquet(f"{scratch_dir}/documents.parquet"), []
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES):
        out = stage(spark, docs, scratch_dir)
        if number < 4:
            assert out.columns == docs.columns and out.dtypes == docs.dtypes
        out.write.parquet(f"{scratch_dir}/stage{number}")
        docs = spark.read.parquet(f"{scratch_dir}/stage{number}")
        seen.append({r.doc_id: r for r in docs.collect()})
    junk = {i for i in range(200) if i % 4 == 3}
    quality, lines, near, clean, encoded = seen
    assert not junk & set(quality) and set(range(200)) - junk <= set(quality)
    assert set(lines) == set(quality) and all("shop" not in (r.text or "") for r in lines.values())
    assert lines[0].n_chars == len(lines[0].text) == len(texts[0].split("\n")[0])
    assert set(lines) - set(near) == {300}
    assert set(near) - set(clean) == {301}
    assert None in clean and encoded[1].decoded == clean[1].text


def test_empty_documents(spark, scratch_dir):
    tables(spark, scratch_dir)
    docs = spark.read.parquet(f"{scratch_dir}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, scratch_dir).count() == 0
