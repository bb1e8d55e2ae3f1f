"""Rating reconciliation, coordinated posts, word bursts and user summaries against plain
recomputation, on made-up rows and on the smallest tables."""

import datetime
import math
import os
import random
from collections import Counter, defaultdict

import pytest
from helpers import line_table
from table_checks import data_root, duck_rows, rows_of

from wordmill.functions.text import tokens
from wordmill.plans.feed_events import add_daily_users, bursts, coordinated_accounts, coordinated_posts, distinct_users_by_period, users_by_period, word_bursts
from wordmill.plans.raters import LABELS, run_rating_reconciliation, true_labels
from wordmill.plans.sentiment import tweets
from wordmill.plans.tables import table


def plain_em(ratings, rounds=20):
    rows = [r for r in ratings if r[3] in LABELS]
    by_tweet = defaultdict(list)
    for f, n, rater, label in rows:
        by_tweet[f, n].append((rater, label))
    p = {t: {j: sum(x == j for _, x in r) / len(r) for j in LABELS} for t, r in by_tweet.items()}
    for _ in range(rounds):
        prior = {j: sum(q[j] for q in p.values()) / len(p) for j in LABELS}
        n, own, every, total = Counter(), Counter(), Counter(), Counter()
        for t, r in by_tweet.items():
            for rater, label in r:
                for j in LABELS:
                    n[rater, j, label] += p[t][j]
                    own[rater, j] += p[t][j]
                    every[j, label] += p[t][j]
                    total[j] += p[t][j]
        g = lambda j, x: (every[j, x] + 1) / (total[j] + 3)
        e = lambda r, j, x: (n[r, j, x] + 10 * g(j, x)) / (own[r, j] + 10)
        p = {t: {j: prior[j] * math.prod(e(a, j, x) for a, x in r) for j in LABELS} for t, r in by_tweet.items()}
        p = {t: {j: q[j] / sum(q.values()) for j in LABELS} for t, q in p.items()}
    return p, {(a, x): [e(a, j, x) for j in LABELS] for a, _, x in n}


def test_true_labels(spark, scratch_dir):
    """Raters 0 to 2 swap positive and negative, the others are mostly right."""
    rng = random.Random(3)
    truth = {i: rng.choice(LABELS) for i in range(150)}
    swap = {"positive": "negative", "negative": "positive", "neutral": "neutral"}
    ratings = []
    for i, label in truth.items():
        for rater in rng.sample(range(9), 4) + [3]:
            given = rng.choice(LABELS) if rng.random() < 0.1 else label
            ratings.append((f"f{i % 3}", i, rater, swap[given] if rater < 3 else given))
    ratings += [("f0", 900, 1, None), ("f0", 901, 4, "unsure"), ("f0", 902, 50, "neutral")]
    frame = spark.createDataFrame(ratings, "file string, line_no long, rater_id long, label string")
    labels, errors = true_labels(frame)
    want, tables = plain_em(ratings)
    got = {(r.file, r.line_no): r for r in labels.collect()}
    assert set(got) == set(want) and got["f0", 902].ratings == 1
    for t, r in got.items():
        assert [r[j] for j in LABELS] == pytest.approx([want[t][j] for j in LABELS], abs=1e-9)
        assert r.label == min(j for j in LABELS if r[j] >= max(want[t].values()) - 1e-6)
    found = {(r.rater_id, r.given): r.errors for r in errors.collect()}
    for key, chances in found.items():
        assert chances == pytest.approx(tables[key], abs=1e-6)
    assert sum(got[f"f{i % 3}", i].label == label for i, label in truth.items()) >= 147
    frame.write.parquet(f"{scratch_dir}/ratings")
    run_rating_reconciliation(spark, f"{scratch_dir}/ratings", f"{scratch_dir}/out")
    assert spark.read.parquet(f"{scratch_dir}/out/errors").count() == len(found)
    assert true_labels(frame.limit(0), 2)[0].count() == 0


def feed(rows):
    """Made-up feed lines from (second after midnight of 4 March 2026, user, text)."""
    at = lambda s: (datetime.datetime(2026, 3, 4) + datetime.timedelta(seconds=s)).strftime("%a %b %d %H:%M:%S +0000 %Y")
    return [f"{at(s)}|{user}|h|n||||||{text}" for s, user, text in rows]


def test_coordinated_posts(spark):
    rng = random.Random(5)
    rows = [(rng.randrange(7200), rng.choice(["1", "2", "3", "44"]), rng.choice(["buy now", "Buy now", "hi"])) for _ in range(150)]
    rows += [(20000, "5", "x"), (20600, "6", "x"), (30000, "5", "y"), (30601, "6", "y")] + [(40000 + i, "7", "own") for i in range(50)]
    lines = line_table(spark, [*feed(rows), "short", f"{feed([(1, '', 'hi')])[0]}"])
    want = defaultdict(list)
    for i, (s, a, x) in enumerate(rows):
        for t, b, y in rows:
            if a < b and x == y and abs(s - t) <= 600:
                want[a, b].append((min(s, t), x))
    got = {(r.user_a, r.user_b): (r.matches, r.texts, r.first_at) for r in coordinated_posts(lines.union(lines)).collect()}
    time = lambda s: datetime.datetime(2026, 3, 4) + datetime.timedelta(seconds=s)
    local = lambda t: datetime.datetime.fromtimestamp(t.replace(tzinfo=datetime.timezone.utc).timestamp())
    assert got == {k: (len(v), len({x for _, x in v}), local(time(min(v)[0]))) for k, v in want.items()}
    assert ("5", "6") in got and not any("7" in pair for pair in got)


SAME_TEXT_PAIRS = """
WITH t AS (
    SELECT DISTINCT file, line_no, epoch(created_at)::BIGINT AS at, user_id, text FROM (WITH {tweets} SELECT * FROM tw)
    WHERE created_at IS NOT NULL AND user_id IS NOT NULL AND text IS NOT NULL
)
SELECT a.user_id, b.user_id, count(*), count(DISTINCT a.text), to_timestamp(min(least(a.at, b.at))) AT TIME ZONE 'UTC'
FROM t a JOIN t b ON a.text = b.text AND a.user_id < b.user_id AND abs(a.at - b.at) <= 600 GROUP BY 1, 2
"""


def test_coordinated_accounts_match_sql(spark):
    from wordmill.plans.oracles import expand

    folder = os.path.join(data_root(), "sf0.001")
    assert rows_of(coordinated_accounts(spark, folder)) == duck_rows(folder, expand(SAME_TEXT_PAIRS))


def check_bursts(spark, lines, got):
    rows = tweets(lines).where("created_at is not null").selectExpr("cast(floor(unix_timestamp(created_at) / 3600) as int) as h", "text").withColumn("words", tokens("text")).collect()
    all_tweets, words = Counter(r.h for r in rows), defaultdict(Counter)
    for r in rows:
        for w in set(r.words or []):
            words[w][r.h] += 1
    want = {}
    for w, r in words.items():
        runs = []
        for a in r:
            for b in (h for h in r if h >= a):
                n = sum(c for h, c in r.items() if a <= h <= b)
                expected = r.total() * sum(c for h, c in all_tweets.items() if a <= h <= b) / len(rows)
                runs.append((round(expected - n * math.log(2), 9), b - a, a, n, expected))
        score, length, a, n, expected = min(runs)
        if -score >= 3:
            want[w] = (a, a + length, n, pytest.approx(expected), pytest.approx(-score, abs=1e-8))
    hour = lambda t: int(t.timestamp()) // 3600
    assert {r.word: (hour(r.first_hour), hour(r.last_hour), r.tweets, r.expected, r.score) for r in got} == want
    return want


def test_word_bursts(spark):
    """A steady word has no burst; one that fills three hours of two days has."""
    rows = [(3600 * h + i, "1", f"steady {'news' if h in (30, 31, 33) else 'calm'} w{h * i % 13}") for h in range(48) for i in range(6)]
    lines = line_table(spark, [*feed(rows), "no time|1"])
    want = check_bursts(spark, lines, bursts(lines).collect())
    assert "steady" not in want and want["news"][2] == 18 and want["news"][1] - want["news"][0] == 3


def test_word_bursts_on_the_feed(spark):
    folder = os.path.join(data_root(), "sf0.001")
    check_bursts(spark, table(spark, folder, "tweet_lines"), word_bursts(spark, folder).collect())


def test_distinct_users(spark, scratch_dir):
    """Late tweets and repeated loads; estimates stay within 2 % of the exact numbers."""
    first = [(86400 * (i % 3) + i, str(i * 7 % 3000), "x") for i in range(9000)]
    late = [(500 + i, f"late{i}", "x") for i in range(400)]
    for batch, rows in (("a", first), ("b", late), ("b", late), ("c", first[:500])):
        add_daily_users(line_table(spark, feed(rows)), f"{scratch_dir}/users", batch)
    days = defaultdict(set)
    for s, user, _ in first + late:
        days[s // 86400].add(user)
    got = {((r.from_day - datetime.date(2026, 3, 4)).days, (r.to_day - datetime.date(2026, 3, 4)).days): r.users for r in users_by_period(spark.read.parquet(f"{scratch_dir}/users")).collect()}
    want = {(a, b): len(set().union(*(days[d] for d in range(a, b + 1)))) for a in days for b in days if a <= b}
    assert got == {k: pytest.approx(n, rel=0.02) for k, n in want.items()}


def test_distinct_users_match_sql(spark):
    from wordmill.plans.oracles import expand

    folder = os.path.join(data_root(), "sf0.01")
    exact = "WITH {tweets}, u AS (SELECT DISTINCT created_at::DATE AS d, user_id FROM tw WHERE created_at IS NOT NULL AND user_id IS NOT NULL), d AS (SELECT DISTINCT d FROM u) SELECT a.d, b.d, count(DISTINCT user_id) FROM d a JOIN d b ON a.d <= b.d JOIN u ON u.d BETWEEN a.d AND b.d GROUP BY 1, 2"
    want = {(a, b): n for a, b, n in duck_rows(folder, expand(exact))}
    got = {(r.from_day, r.to_day): r.users for r in distinct_users_by_period(spark, folder).collect()}
    assert got == {k: pytest.approx(n, rel=0.02) for k, n in want.items()}
