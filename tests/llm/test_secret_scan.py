"""Secret scans: made-up credentials are found at their places, look-alikes are not."""

import hashlib
import random

from wordmill.llm.secret_scan import FEATURES, Describer, scan_secrets, train_filter

WORDS = ["winter", "garden", "letter", "station", "paper", "market", "silver", "bridge"]


def findings(seed, n):
    """Made-up findings: random hexadecimal tokens against checksums, slugs and placeholders."""
    rng = random.Random(seed)
    rows = []
    for _ in range(n):
        digest = hashlib.sha256(str(rng.random()).encode()).hexdigest()
        slug = "-".join(rng.choices(WORDS, k=3)) + "-2024"
        before, value, secret = rng.choice([('token = "', digest[:40], 1), ("secret: ", digest[:32].upper(), 1), ("commit ", digest[:40], 0), ("see ", slug, 0), ("api_key=", "your_key_goes_here", 0)])
        lead = " ".join(rng.choices(WORDS, k=5))
        rows.append((f'{lead} {before}{value}{chr(34) if before.endswith(chr(34)) else ""} {lead}', "site", value, secret))
    return rows


def test_held_out_findings(spark):
    schema = "text string, source string, value string, secret int"
    dictionary = spark.createDataFrame([(w,) for w in [*WORDS, None, " "]], "line string")
    model = train_filter(spark.createDataFrame(findings(1, 400) + [(None, None, None, 1)], schema), dictionary)
    unseen = findings(2, 200)
    docs = [(i, text, source, "x") for i, (text, source, _, _) in enumerate(unseen)]
    docs += [(900, None, None, ""), (901, "", "", ""), (902, docs[0][1] * 2000, None, ""), (None, "nothing here", "", "")]
    got = scan_secrets(spark.createDataFrame(docs, "doc_id long, text string, source string, value string"), model, dictionary).collect()
    texts = {i: t for i, t, *_ in docs}
    assert all(texts[r.doc_id][r.start : r.start + r.length] == r.value for r in got)
    found = {r.doc_id for r in got}
    assert sum((i in found) == bool(secret) for i, (*_, secret) in enumerate(unseen)) >= 195
    assert not found & {900, 901, None}
    assert len([r for r in got if r.doc_id == 902]) in (0, 1999, 2000)


def test_description():
    describer = Describer(WORDS)
    numbers = dict(zip(FEATURES, describer.describe("gardenwinter99", 'key = "', '"', "docs/a"), strict=True))
    assert numbers["covered"] == 12 / 14 and numbers["longest_word"] == 6
    assert numbers["assigned"] == numbers["quoted"] == numbers["named"] == numbers["tryout_path"] == 1
    assert describer.surprise("garden") < describer.surprise("x9q2zz")
