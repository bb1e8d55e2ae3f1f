"""Whole ad texts, vacancy groups and mention influence on small made-up tables."""

import pytest
from helpers import line_table, word_table, write_tables

from wordmill.plans.influence import mention_influence
from wordmill.plans.postings import current_ad_texts, vacancy_groups

A, B = "0A1B2C3D-0000-1111-2222-333344445555", "0a1b2c3d-0000-1111-2222-333344445555"


def test_current_ad_texts(spark, scratch_dir):
    old = ["lost line", f'{A},"old text"', "", f'{B},"first, with comma', 'and a second line"', A + "x", f"{A[:-1]}"]
    new = [f"{A}", "goes on, here", f"{A},\"", f"{B}x,no id"]
    lines = line_table(spark, old, "ads/1").union(line_table(spark, new, "ads/2"))
    write_tables(scratch_dir, ad_lines=lines.union(lines))
    got = {r.id: (r.file, r.line_no, r.text) for r in current_ad_texts(spark, scratch_dir).collect()}
    assert got == {
        A: ("ads/2", 3, f'"\n{B}x,no id'),
        B: ("ads/1", 4, f'"first, with comma\nand a second line"\n{A}x\n{A[:-1]}'),
    }


def test_vacancy_groups(spark, scratch_dir):
    words = [f"w{i}" for i in range(12)]
    ads = {"d": words[:10], "c": words[:10], "b": words[1:11], "a": words[2:12], "z": ["other"], "s": ["the"]}
    lines = [f"{i},{' '.join(w)}" for i, w in ads.items()] + [",no id", "c," + words[0]]
    write_tables(scratch_dir, board_ad_lines=line_table(spark, lines), stop_words=word_table(spark, ["the"]))
    got = {(r.id, r.vacancy, r.postings) for r in vacancy_groups(spark, scratch_dir).collect()}
    # 9 of 11 words are shared by neighbours; d and a are joined through b.
    assert got == {(i, "a", 4) for i in "abcd"} | {("z", "z", 1)}


def test_mention_influence(spark, scratch_dir):
    tweet = lambda author, text: f"t|1|{author}|n||||||{text}"
    lines = [tweet("Ann", "@bob @BOB hi @ann"), tweet("bob", "@Zoë_1, and @cy"), tweet("", "@ann"), tweet("dan", ""), "short"]
    write_tables(scratch_dir, tweet_lines=line_table(spark, lines + lines[:1]))
    got = {r.account: r for r in mention_influence(spark, scratch_dir).collect()}
    links = {"ann": ["bob"], "bob": ["zoë_1", "cy"], "zoë_1": [], "cy": [], "dan": []}
    rank = dict.fromkeys(links, 0.2)
    for _ in range(10):
        idle = sum(r for a, r in rank.items() if not links[a])
        rank = {b: 0.03 + 0.85 * (sum(rank[a] / len(to) for a, to in links.items() if b in to) + idle / 5) for b in links}
    assert {a: r.influence for a, r in got.items()} == pytest.approx(rank)
    assert got["bob"].mentioned_by == 1 and got["ann"].mentioned_by == 0
    assert sum(r.influence for r in got.values()) == pytest.approx(1)
