"""Connected components against a brute-force search on small random graphs."""

import random

from wordmill.operators.components import connected_components


def search(edges):
    near = {}
    for a, b in edges:
        if a is not None and b is not None and a != b:
            near.setdefault(a, set()).add(b)
            near.setdefault(b, set()).add(a)
    out = {}
    for start in sorted(near):
        todo = [start]
        while todo:
            node = todo.pop()
            if node not in out:
                out[node] = start
                todo += near[node]
    return out


def test_components(spark):
    rng = random.Random(5)
    chain = [(i, i + 1) for i in range(1000, 1040)]
    edges = chain + [(rng.randrange(120), rng.randrange(120)) for _ in range(70)] + [(7, None), (None, None), (500, 500), (3, 2000), (2000, 3)]
    df = spark.createDataFrame(edges, "a long, b long")
    rows = connected_components(df).collect()
    assert len(rows) == len({r.node for r in rows})
    assert {r.node: r.component for r in rows} == search(edges)
    assert connected_components(df.limit(0)).count() == 0
