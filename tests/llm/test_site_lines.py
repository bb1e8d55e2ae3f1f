"""Boilerplate lines are judged against the pages of their own host."""

import random
from collections import Counter, defaultdict

from wordmill.llm import site_lines
from wordmill.llm.site_lines import documents_without_site_lines, drop_site_lines

SCHEMA = "doc_id long, text string, source string, lines_removed string, _x int"


def brute_force(rows, ratio, min_pages):
    pages, lines = Counter(), defaultdict(Counter)
    for _, text, host, *_ in rows:
        if host is not None:
            pages[host] += 1
            lines[host].update({s.strip() for s in (text or "").split("\n")} - {""})
    bad = {h: {s for s, n in c.items() if n >= min_pages and n > ratio * pages[h]} for h, c in lines.items()}
    out = []
    for i, text, host, *_ in rows:
        if text is None or host is None:
            out.append((i, text))
        else:
            out.append((i, "\n".join(s for s in text.split("\n") if s.strip() not in bad[host])))
    return Counter(out)


def pages():
    rows = [(i, f"Menu\nstory {i}\n\n  Menu \nfoot {i % 7}", "a") for i in range(40)]
    rows += [(100 + i, "Menu\nonly here" if i < 2 else f"own {i}", "b") for i in range(30)]
    rows += [(200, None, "a"), (201, "", "a"), (202, "Menu", None), (None, "Menu", "a"), (1, "Menu\nstory 1", "a"), (1, "Menu\nstory 1", "a")]
    rows += [(300, "Menu\n" + "long line " * 20000, "a")]
    return [(*r, "kept", 1) for r in rows]


def test_matches_brute_force(spark, monkeypatch):
    docs = spark.createDataFrame(pages(), SCHEMA).drop("lines_removed")
    for bound in (site_lines.BROADCAST_LINES, 0):
        monkeypatch.setattr(site_lines, "BROADCAST_LINES", bound)
        got = drop_site_lines(docs, ratio=0.1, min_pages=3)
        assert got.columns == ["doc_id", "text", "source", "_x", "lines_removed"]
        assert Counter((r.doc_id, r.text) for r in got.collect()) == brute_force(pages(), 0.1, 3)
    removed = {r.doc_id: r.lines_removed for r in got.collect()}
    assert removed[0] == 3 and removed[100] == 0 and removed[200] == 0


def test_empty_table_and_query(spark, scratch_dir):
    docs = spark.createDataFrame(pages(), SCHEMA).drop("lines_removed")
    assert drop_site_lines(docs.limit(0)).count() == 0
    docs.write.parquet(f"{scratch_dir}/documents.parquet")
    assert documents_without_site_lines(spark, scratch_dir).count() == len(pages())


def test_menus_longer_than_their_pages(spark):
    """Every page has the same twelve menu lines and one sentence of its own."""
    rng = random.Random(8)
    menu = [f"menu entry {k} of our large shop" for k in range(12)]
    own = [" ".join(f"w{rng.randrange(3000)}" for _ in range(9)) for _ in range(200)]
    rows = [(i, "\n".join([*menu[:6], text, *menu[6:]]), "host", "h", "p", ["l"], 1.5) for i, text in enumerate(own)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, _host string, host string, lines array<string>, _kept double")
    got = drop_site_lines(docs).collect()
    assert {r.doc_id: r.text for r in got} == dict(enumerate(own))
    assert all((r._host, r.host, r.lines, r._kept, r.lines_removed) == ("h", "p", ["l"], 1.5, 12) for r in got)


def test_copies_of_an_article_keep_their_text(spark):
    """A third of a host's pages are copies, another one near copies that differ in a few words."""
    rng = random.Random(5)
    article = lambda: [" ".join(f"w{rng.randrange(3000)}" for _ in range(12)) for _ in range(10)]
    copied, edited = article(), article()
    bodies = [article() for _ in range(40)] + [copied] * 40
    for i in range(40):
        lines = list(edited)
        lines[i % 10] = lines[i % 10].replace(" ", f" new{i} ", 1)
        bodies.append(lines)
    rows = [(i, "\n".join(["Menu", *body, "All rights reserved"]), "host") for i, body in enumerate(bodies)]
    got = drop_site_lines(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    assert {r.doc_id: r.text for r in got} == {i: "\n".join(body) for i, body in enumerate(bodies)}
