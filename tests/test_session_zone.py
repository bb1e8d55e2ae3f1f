"""Hours and line patterns do not depend on the session's time zone or on line endings."""

import pytest
from helpers import line_table, word_table, write_tables
from pyspark.sql import functions as F

from wordmill.plans import feed_quality, sentiment


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Kolkata"])
def test_hours_are_utc(spark, scratch_dir, zone):
    # Made-up feed lines: created at 13:05 and 15:40 UTC, landed in the hour from 16:00.
    lines = ["Wed Mar 04 08:05:22 -0500 2026|1|h|n||||||good", "Wed Mar 04 21:10:00 +0530 2026|2|h|n||||||bad"]
    write_tables(scratch_dir, tweet_lines=line_table(spark, lines, "feed/2026-03-04/16/c000.psv"), good_words=word_table(spark, ["good"]), bad_words=word_table(spark, ["bad"]))
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        hours = sentiment.sentiment_by_hour(spark, scratch_dir).select(F.unix_timestamp("hour").alias("h"), "tweets").collect()
        late = feed_quality.late_tweet_lines(spark, scratch_dir).select("line_no", "lag_minutes").collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert {(r.h % 86400 // 3600, r.h % 3600, r.tweets) for r in hours} == {(13, 0, 1), (15, 0, 1)}
    assert [tuple(r) for r in late] == [(1, 174)]


def test_carriage_returns_are_no_line_ends(spark):
    tweets = line_table(spark, ["Wed Mar 04 08:05:22 -0500 2026|12\r|h|n||||||text", "Wed Mar 04 08:05:22 -0500 2026|12|h|n||||||text"])
    assert [r.s for r in tweets.select(feed_quality.tweet_line_status(F.col("line")).alias("s")).collect()] == ["no_user", "ok"]
    ads = line_table(spark, ["0A1B2C3D-0000-1111-2222-333344445555\r,text", "0A1B2C3D-0000-1111-2222-333344445555,text"])
    assert [r.s for r in ads.select(feed_quality.ad_line_status(F.col("line")).alias("s")).collect()] == ["bad_id", "ok"]
