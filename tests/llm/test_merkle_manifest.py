"""Digests and proofs equal those of a plain recomputation of the trees."""

from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from wordmill.llm import merkle_manifest as merkle
from wordmill.llm.merkle_manifest import folded_root, manifest, proof_digest, row_digest

SCHEMA = "doc_id long, text string, source string, n int, root int, place string, tree string, top long"


def sha(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf_of(values):
    return sha(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def tree(nodes):
    """The root of ``nodes`` and the siblings of each, level by level."""
    proofs, members = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(i, min(i + 3, len(nodes))) for i in range(0, len(nodes), 3)]
        for run in runs:
            for i in run:
                for leaf in members[i]:
                    proofs[leaf] += [nodes[j] for j in run if j != i]
        members = [[leaf for i in run for leaf in members[i]] for run in runs]
        nodes = [sha(*(nodes[i] for i in run)) for run in runs]
    return nodes[0], proofs


def expected(rows):
    groups = defaultdict(list)
    for row in rows:
        groups[row[2]].append((row[0] is not None, row[0] or 0, leaf_of(row[:4])))
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = {name: tree([leaf for *_, leaf in sorted(groups[name])]) for name in names}
    root, tops = tree([trees[name][0] for name in names])
    out = []
    for name, top in zip(names, tops):
        for (known, i, leaf), proof in zip(sorted(groups[name]), trees[name][1]):
            out.append((i if known else None, leaf, trees[name][0], root, sha(*proof, *top)))
    return sorted(out, key=str)


def documents():
    rows = [(i * 7 % 1000, f"text {i}", "large", i) for i in range(230)]
    rows += [(5000 + i, None, f"site {i % 11}", i) for i in range(40)]
    rows += [(1, "", None, None), (2, "é\n" * 9000, "Ünique", 3), (3, "x", "", 1), (4, "only", "=odd", 4), (None, "no id", "large", 2)]
    rows += [(7, "again", "large", 0)] * 3
    return rows


@pytest.mark.parametrize("height", [7, 2])
def test_matches_recomputed_trees(spark, monkeypatch, height):
    monkeypatch.setattr(merkle, "HEIGHT", height)
    rows = documents()
    docs = spark.createDataFrame([(*r, 1, "p", "t", 5) for r in rows], SCHEMA)
    leaves = docs.withColumn("leaf", row_digest("doc_id", "text", "source", "n"))
    got = manifest(leaves)
    assert set(got.columns) == {*leaves.columns, "subroot", "proof"}
    folded = got.select("doc_id", "leaf", "subroot", "root", proof_digest("proof").alias("p"), folded_root("leaf", "proof").alias("folded"), folded_root(F.sha2("leaf", 256), "proof").alias("wrong"), "place", "top").collect()
    assert sorted((tuple(r[:5]) for r in folded), key=str) == expected(rows)
    assert all(r.folded == r.root != r.wrong and r.place == "p" and r.top == 5 for r in folded)


def test_few_rows(spark):
    docs = spark.createDataFrame([(9, "one", "a", 1)], "doc_id long, text string, source string, n int")
    leaves = docs.withColumn("leaf", row_digest("doc_id", "text", "source", "n"))
    row = manifest(leaves).first()
    assert row.root == row.subroot == row.leaf == leaf_of((9, "one", "a", 1)) and row.proof == []
    assert manifest(leaves.limit(0)).count() == 0
