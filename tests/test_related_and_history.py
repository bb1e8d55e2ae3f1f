"""Related ads against all pairs, and ad histories with their word changes, on made-up ads."""

import datetime
import math
import os
import random
from collections import Counter
from functools import lru_cache

import pytest
from helpers import line_table, write_tables

from wordmill.operators import alignment
from wordmill.plans.ad_history import ad_text_changes, ad_text_history, texts_as_of, texts_on
from wordmill.plans.tables import table


def common_length(a, b):
    @lru_cache(None)
    def best(i, j):
        if i == len(a) or j == len(b):
            return 0
        return 1 + best(i + 1, j + 1) if a[i] == b[j] else max(best(i + 1, j), best(i, j + 1))

    return best(0, 0)


@pytest.mark.parametrize("bits", [1 << 31, 12])
def test_edit_scripts_are_shortest(monkeypatch, bits):
    monkeypatch.setattr(alignment, "MAX_BITS", bits)
    rng = random.Random(2)
    for _ in range(400):
        a, b = (rng.choices("abcd", k=rng.randrange(14)) for _ in "ab")
        edits = alignment.edit_script(a, b)
        part = lambda *ops: [w for op, words in edits for w in words if op in ops]
        assert part("keep", "remove") == a and part("keep", "add") == b
        assert len(part("keep")) == common_length(tuple(a), tuple(b)) and all(words for _, words in edits)


A, B = "0A1B2C3D-0000-1111-2222-333344445555", "0a1b2c3d-0000-1111-2222-333344445555"


def test_history_and_changes(spark, scratch_dir):
    """An edited ad, one that returns to its first text, and a file that landed twice."""
    file = lambda day, n: f"ads/2026-03-{day:02}/export-{n}.csv"
    days = [
        (file(2, 1), [f'{A},"we seek a cook"', f"{B},x  y"]),
        (file(2, 2), [f'{A},"we seek a good cook"']),
        (file(4, 1), [f'{A},"we seek a good cook"', f"{B},x y"]),
        (file(5, 1), [f'{A},"you seek good cooks"', f"{B},"]),
        (file(9, 1), [f"{A},we seek a good cook"]),
        ("ads/2026-13-01/export-1.csv", [f"{A},no such day"]),
    ]
    lines = [line_table(spark, rows, name) for name, rows in days]
    everything = lines[1]
    for part in [*lines, lines[3]]:
        everything = everything.union(part)
    write_tables(scratch_dir, ad_lines=everything)
    day = lambda n: datetime.date(2026, 3, n)
    history = ad_text_history(spark, scratch_dir)
    assert {tuple(r) for r in history.collect()} == {
        (A, 1, day(2), day(5), "we seek a good cook"),
        (A, 2, day(5), day(9), "you seek good cooks"),
        (A, 3, day(9), None, "we seek a good cook"),
        (B, 1, day(2), day(4), "x  y"),
        (B, 2, day(4), day(5), "x y"),
        (B, 3, day(5), None, ""),
    }
    assert {tuple(r) for r in texts_on(history, day(8)).collect()} == {(A, 2, "you seek good cooks"), (B, 3, "")}
    asked = spark.createDataFrame([(A, day(4)), (A, day(9)), (B, day(1))], "id string, day date")
    assert Counter((r.day, r.version) for r in texts_as_of(history, asked).collect()) == {(day(4), 1): 1, (day(9), 3): 1, (day(1), None): 1}
    changes = {(r.id, r.version): (r.removed, r.added, [(e.op, e.words) for e in r.edits]) for r in ad_text_changes(spark, scratch_dir).collect()}
    assert changes[B, 2] == (0, 0, [("keep", ["x", "y"])]) and changes[B, 3] == (2, 0, [("remove", ["x", "y"])])
    assert changes[A, 2] == (3, 2, [("remove", ["we"]), ("add", ["you"]), ("keep", ["seek"]), ("remove", ["a"]), ("keep", ["good"]), ("remove", ["cook"]), ("add", ["cooks"])])
    assert set(changes) == {(A, 2), (A, 3), (B, 2), (B, 3)}
