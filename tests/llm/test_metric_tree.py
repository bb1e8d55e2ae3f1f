"""The tree search returns what a comparison with every vector does."""

import math
import random

import numpy as np
import pyarrow as pa

from wordmill.llm import metric_tree
from wordmill.llm.metric_tree import Space, Tree, most_similar, tree_pages, whole_vectors


def brute_force(vectors, queries, k):
    out = set()
    for q, x in queries:
        scores = sorted((-sum(a * b for a, b in zip(x, v)), i) for i, v in vectors if i != q)
        out |= {(q, rank, i, -s) for rank, (s, i) in enumerate(scores[:k], 1)}
    return out


def test_matches_brute_force(spark, monkeypatch):
    """Clusters, lengths that differ, many equal vectors and ties, over one and over many trees."""
    rng = random.Random(1)
    centres = [[rng.randrange(-300, 300) for _ in range(8)] for _ in range(12)]
    vectors = [(i, [c + rng.randrange(-9, 10) for c in rng.choice(centres)]) for i in range(700)]
    vectors += [(1000 + i, [5, -7, 100, 0, 0, 1, 2, 90]) for i in range(300)]
    vectors += [(2000 + i, [i % 3, 0, 0, 0, 0, 0, 0, 0]) for i in range(30)] + [(3000, [1, 2]), (3050, [0] * 8)]
    rng.shuffle(vectors)
    rows = vectors + vectors[:50] + [(None, [1] * 8), (5000, None)]
    table = spark.createDataFrame([(*r, 1, 2) for r in rows], "vec_id long, vector array<long>, asked int, score int")
    queries = table.where("vec_id % 50 = 0")
    want = brute_force(vectors, [v for v in vectors if v[0] % 50 == 0], 5)
    for size, page in ((16_384, 128), (60, 4)):
        monkeypatch.setattr(metric_tree, "TREE_VECTORS", size)
        monkeypatch.setattr(metric_tree, "PAGE", page)
        got = [tuple(r) for r in most_similar(table, queries).collect()]
        assert len(got) == len(want) and set(got) == want
    assert most_similar(table.limit(0), queries).count() == 0 == most_similar(table, queries.limit(0)).count()
    two = table.where("vec_id in (2000, 2001)")
    assert {tuple(r) for r in most_similar(two, two).collect()} == {(2000, 1, 2001, 0), (2001, 1, 2000, 0)}


def test_stored_distances_save_work():
    """In a clustered table most distances are never computed."""
    rng = np.random.default_rng(2)
    vectors = np.unique(np.rint(rng.normal(0, 400, (40, 6)).repeat(100, axis=0) + rng.normal(0, 5, (4000, 6))).astype(np.int64), axis=0)
    space = Space(6, float((vectors.astype(float) ** 2).sum(axis=1).max()))
    rows = []
    for page, entries, to_parent, radii, below in tree_pages(vectors, vectors[0], space):
        rows.append({"page": page, "leaf": radii is None, "vectors": vectors[entries].ravel(), "to_parent": to_parent, "radius": radii, "child": below, "ids": entries, "id_ends": np.arange(1, len(entries) + 1)})
    pages = pa.Table.from_pylist(rows, schema=pa.schema([f for f in metric_tree._arrow_schema() if f.name in rows[0]]))
    tree = Tree(pages, space)
    for query in vectors[::400]:
        scores = vectors @ query
        assert tree.best(query, 7) == sorted(((int(s), i) for i, s in enumerate(scores)), key=lambda x: (-x[0], x[1]))[:7]
    assert tree.computed < 0.5 * len(vectors) * len(vectors[::400])


def test_whole_vectors(spark):
    rows = [(1, [0.5, -0.001]), (2, [math.nan, 1.0]), (3, [1.0, None]), (4, None), (5, [math.inf, 0.0]), (6, [-1.0, 0.00390625])]
    got = whole_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).collect()
    assert {r.vec_id: r.vector for r in got} == {1: [128, -1], 6: [-256, 1]}
