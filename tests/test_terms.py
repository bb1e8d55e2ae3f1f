"""Multi-word terms equal a full count of all phrases."""

import os
import random
import re
from collections import Counter, defaultdict

import pytest
from helpers import line_table, word_table, write_tables
from table_checks import data_root

from wordmill.plans.tables import table
from wordmill.plans.terms import ad_terms


def full_count(lines, stop):
    counts, ads, total, ids = Counter(), defaultdict(set), 0, set()
    for line in lines:
        name, _, rest = line.partition(",")
        words = [w.lower() for w in re.findall("[A-Za-z0-9'-]+", rest.partition(",")[0])]
        total += sum(w not in stop for w in words)
        ids |= {name} - {""} if any(w not in stop for w in words) else set()
        for i in range(len(words)):
            for size in range(1, 6):
                phrase = tuple(words[i : i + size])
                if len(phrase) == size and not stop & set(phrase):
                    counts[phrase] += 1
                    ads[phrase] |= {name} - {""}
    lift = lambda p: min(counts[p] * total / (counts[p[:k]] * counts[p[k:]]) for k in range(1, len(p)))
    terms = {p: lift(p) for p in counts if len(p) > 1 and len(ads[p]) >= max(3, len(ids) / 1000) and lift(p) >= 10}
    inner = {(q[a:b], counts[q]) for q in terms for a in range(len(q)) for b in range(a + 2, len(q) + 1) if b - a < len(q)}
    return {" ".join(p): (len(p), len(ads[p]), counts[p], pytest.approx(x)) for p, x in terms.items() if (p, counts[p]) not in inner}


def check(spark, folder):
    lines = [r.line for r in table(spark, folder, "ad_lines").collect()]
    stop = {r.line.split("\t")[0] for r in table(spark, folder, "stop_words").collect()}
    got = {r.term: (r.words, r.ads, r.occurrences, r.lift) for r in ad_terms(spark, folder).collect()}
    assert got == full_count(lines, stop)
    return got


def test_made_up_ads(spark, scratch_dir):
    rng = random.Random(3)
    terms = ["senior data engineer", "machine learning", "first aid at sea", "profit and loss", "a b c d e f"]
    words = [f"w{k}" for k in range(60)]
    text = lambda: " ".join(t for _ in range(12) for t in (rng.choice(words), rng.choice([*terms, "the", "and"])))
    ads = [f"id{i % 70},{text()},{text()}" for i in range(90)] + [f",{text()}" for _ in range(9)] + ["id1", "", "id2,the and"]
    write_tables(scratch_dir, ad_lines=line_table(spark, ads), stop_words=word_table(spark, ["the", "and", "at"]))
    got = check(spark, scratch_dir)
    assert {"machine learning", "senior data engineer", "first aid"} <= set(got) and "data engineer" not in got


def test_smallest_tables(spark):
    check(spark, os.path.join(data_root(), "sf0.001"))
