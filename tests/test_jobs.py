"""File-to-file jobs: text outputs, quarantine tables and reports."""

from __future__ import annotations

from helpers import line_table, word_table, write_tables

from wordmill.plans import feed_quality, sentiment

# Made-up feed lines for the test.
TWEETS = ["t|1|u|n||||||good good", "t|2|u|n||||||bad", "t|3|u|n||||||good bad"]


def test_sentiment_job_writes_tab_separated_counts(spark, scratch_dir):
    write_tables(scratch_dir, feed=line_table(spark, TWEETS), good=word_table(spark, ["good"]), bad=word_table(spark, ["bad"]))
    out = f"{scratch_dir}/out"
    for _ in range(2):  # the second run replaces the first run's output
        sentiment.run_sentiment_job(spark, f"{scratch_dir}/feed.parquet", f"{scratch_dir}/good.parquet",
                                    f"{scratch_dir}/bad.parquet", out)
    assert sorted(r.value for r in spark.read.text(out).collect()) == ["Negative\t1", "Positive\t1"]


def test_tweet_validation_quarantines_defects(spark, scratch_dir):
    # Made-up raw lines: one well-formed and one of each defect.
    lines = [
        "Wed Mar 04 13:05:22 -0500 2026|123|h|n|l|||||text",
        "",
        "a|b",
        "Wed Mar 04 13:05:22 -0500 2026|123|h|n|l|||||text|more",
        "Wed Mar 04 13:05:22 -0500|123|h|n|l|||||text",
        "Wed Mar 04 13:05:22 -0500 2026|12a|h|n|l|||||text",
        "Wed Mar 04 13:05:22 -0500 2026|123|h|n|l|||||",
    ]
    write_tables(scratch_dir, feed=line_table(spark, lines))
    report = feed_quality.run_tweet_validation(spark, f"{scratch_dir}/feed.parquet", f"{scratch_dir}/quarantine")
    assert {r.status: r.lines for r in report.collect()} == {
        "ok": 1, "blank": 1, "short": 1, "long": 1, "bad_time": 1, "no_user": 1, "no_text": 1,
    }
    quarantined = spark.read.parquet(f"{scratch_dir}/quarantine")
    assert quarantined.count() == 6 and set(quarantined.columns) >= {"status", "line"}


def test_ad_validation_statuses(spark, scratch_dir):
    uid = "F0E4F22E-7D9B-4177-992C-09F18F76A8AF"
    # Made-up export lines: well-formed, blank, bad id, no text, quoted empty text, cut.
    lines = [f'{uid},"text"', "", 'K1,"text"', uid, f'{uid},""', f'{uid},"a, b"']
    write_tables(scratch_dir, ads=line_table(spark, lines))
    report = feed_quality.run_ad_validation(spark, f"{scratch_dir}/ads.parquet", f"{scratch_dir}/q")
    assert {r.status: r.lines for r in report.collect()} == {"ok": 1, "blank": 1, "bad_id": 1, "no_text": 2, "cut": 1}


def test_jobs_read_plain_text_files(spark, scratch_dir):
    from test_hand_cases import ADS, BAD, DICTIONARY, GOOD, STOP, TWEETS

    from wordmill.plans import keywords

    def text(name, lines):
        path = f"{scratch_dir}/{name}.txt"
        with open(path, "w") as fh:
            fh.write("\n".join(lines) + "\n")
        return path

    out = f"{scratch_dir}/sentiment"
    sentiment.run_sentiment_job(spark, text("feed", TWEETS), text("good", GOOD), text("bad", BAD), out, fmt="text")
    assert sorted(r.value for r in spark.read.text(out).collect()) == ["Negative\t2", "Positive\t3"]
    out = f"{scratch_dir}/keywords"
    keywords.run_keyword_job(spark, text("ads", ADS), text("stop", STOP), text("dict", DICTIONARY), out, fmt="text")
    assert "k4\t{(table)}" in {r.value for r in spark.read.text(out).collect()}
