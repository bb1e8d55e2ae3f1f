"""Multi-word terms of the job ads, such as job titles and skills."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wordmill.functions.text import AD_TOKEN, tokens
from wordmill.operators.shared_tables import SharedTables
from wordmill.plans.keywords import dealt_by_id, per_word, remove_stop_words
from wordmill.plans.tables import table
from wordmill.sources.lines import parse_ad_lines, stop_words

LONGEST = 5
LEAST_ADS = 3
LEAST_SHARE = 0.001
LEAST_LIFT = 10.0


def _counted(phrases: DataFrame) -> DataFrame:
    """(phrase, n, ads) of (phrase, id) occurrences, first summed for each id."""
    per_id = phrases.groupBy("phrase", "id").agg(F.count(F.lit(1)).alias("n"))
    return per_id.groupBy("phrase").agg(F.sum("n").alias("n"), F.count("id.id").alias("ads"))


def _in_ads(ads: DataFrame, size: int) -> DataFrame:
    """(phrase, n, ads) of all phrases of ``size`` words: for every ad one row for each occurrence,
    with n = 1, and with ads = 1 for just one of those that are equal. Summed by phrase they give
    what ``_counted`` does, and no ad's phrases have to be brought together."""
    # Where a word is missing, so is the phrase.
    phrase = lambda w, i: reduce(lambda a, k: F.concat(a, F.lit(" "), F.get("words", i + k)), range(1, size), w)
    phrases = F.array_compact(F.transform("words", phrase) if size > 1 else F.col("words"))
    # In order, equal phrases of an ad follow one another.
    ordered = ads.select("id", F.sort_array(phrases).alias("phrases"))
    first = lambda p, i: F.col("id.id").isNotNull() & ~p.eqNullSafe(F.get("phrases", i - 1))
    row = lambda p, i: F.struct(p.alias("phrase"), F.lit(1).alias("n"), first(p, i).cast("int").alias("ads"))
    return ordered.select(F.inline(F.transform("phrases", row)))


def _summed(counts: DataFrame) -> DataFrame:
    return counts.groupBy("phrase").agg(F.sum("n").alias("n"), F.sum("ads").alias("ads"))


def _part(phrase: str, first: Column | int, size: Column | int) -> Column:
    return F.concat_ws(" ", F.slice(F.split(phrase, " "), first, size))


def ad_words(lines: DataFrame, stop_lines: DataFrame) -> DataFrame:
    """(id, words): the content words of each ad in text order, with a NULL wherever a stop
    word or the end of a line parts them.

    ``id`` holds the ad's id and, for lines without one, the row, so that each of these stays
    by itself.
    """
    row = F.monotonically_increasing_id().alias("row")
    rows = parse_ad_lines(lines).where(F.col("text").isNotNull()).select(row, "id", "text")
    rows = rows.withColumn("id", F.struct("id", F.when(F.col("id").isNull(), F.col("row")).alias("row")))
    words = dealt_by_id(rows, lines.count()).select("row", "id", F.posexplode(tokens("text", AD_TOKEN)).alias("at", "word"))
    words = remove_stop_words(words, stop_words(stop_lines))
    found = words.groupBy("id").agg(F.sort_array(F.collect_list(F.struct("row", "at", "word"))).alias("found"))

    def parted(entry: Column, place: Column) -> Column:
        before = F.get("found", place - 1)
        follows = (before["row"] == entry["row"]) & (before["at"] == entry["at"] - 1)
        return F.when(follows, F.array(entry["word"])).otherwise(F.array(F.lit(None).cast("string"), entry["word"]))

    return found.select("id", F.flatten(F.transform("found", parted)).alias("words"))


def _runs(size: int) -> Column:
    """For every entry of ``words``, itself and the next ones as ``w0``, ``w1``, …"""
    return F.transform("words", lambda w, i: F.struct(w.alias("w0"), *[F.get("words", i + k).alias(f"w{k}") for k in range(1, size)]))


def frequent_phrases(ads: DataFrame, tables: SharedTables, least_ads: float, longest: int = LONGEST) -> DataFrame:
    """(phrase, words, n, ads) of phrases that stand in ``least_ads`` ads, single words included.

    ``ads`` is a stored table as ``ad_words`` returns it. Phrases grow by one word at a time: one
    is only counted where both parts that lack an end word are frequent, so most of the text drops
    out early. Single words and pairs are counted within their ads, which stay where they are.
    """
    single = tables.store("words1", _summed(_in_ads(ads, 1)).where(F.col("ads") >= least_ads))
    known = per_word(single.select("phrase"))
    pairs = _in_ads(ads, 2)
    for k in (1, 2):
        pairs = pairs.join(known, F.split_part(pairs["phrase"], F.lit(" "), F.lit(k)) == known["phrase"], "left_semi")
    last = tables.store("words2", _summed(pairs).where(F.col("ads") >= least_ads))
    found = [df.select("phrase", F.lit(size).alias("words"), "n", "ads") for size, df in ((1, single), (2, last))]

    text = lambda low, high: F.concat_ws(" ", *[f"w{k}" for k in range(low, high)])
    rows = ads.select("id", F.inline(_runs(longest)))
    for size in range(3, longest + 1):
        # A word further on may follow although one between is missing.
        rows = rows.where(reduce(lambda a, b: a & b, [F.col(f"w{k}").isNotNull() for k in range(size)]))
        known = per_word(last.select("phrase"))
        for low in (0, 1):
            rows = rows.join(known, text(low, low + size - 1) == known["phrase"], "left_semi")
        if size < longest:  # the next size goes on from these
            rows = tables.store(f"runs{size}", rows)
        last = tables.store(f"words{size}", _counted(rows.select("id", text(0, size).alias("phrase"))).where(F.col("ads") >= least_ads))
        found.append(last.select("phrase", F.lit(size).alias("words"), "n", "ads"))
    return tables.store("phrases", reduce(DataFrame.union, found))


def multi_word_terms(lines: DataFrame, stop_lines: DataFrame) -> DataFrame:
    """(term, words, ads, occurrences, lift) of the phrases that belong together.

    A phrase is up to five neighbouring content words of one ad line. It is a term if it
    stands in enough ads and, wherever it is cut in two, occurs at least ten times as often as
    its parts would meet by chance. Terms that only occur within a longer one are left out.
    """
    tables = SharedTables(lines.sparkSession)
    ads = tables.store("ads", ad_words(lines, stop_lines))
    total, ids = ads.agg(F.coalesce(F.sum(F.size(F.array_compact("words"))), F.lit(0)), F.count("id.id")).first()
    phrases = frequent_phrases(ads, tables, max(LEAST_ADS, ids * LEAST_SHARE))

    cut = F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("cut")
    cuts = phrases.where("words > 1").select("*", cut).select("*", _part("phrase", 1, F.col("cut")).alias("start"), _part("phrase", F.col("cut") + 1, F.col("words") - F.col("cut")).alias("end"))
    counts = lambda name: phrases.select(F.col("phrase").alias(name), F.col("n").alias(f"n_{name}"))
    lift = F.min(F.col("n") * F.lit(float(total)) / (F.col("n_start") * F.col("n_end"))).alias("lift")
    terms = cuts.join(counts("start"), "start").join(counts("end"), "end").groupBy("phrase", "words", "ads", "n").agg(lift)
    terms = tables.store("terms", terms.where(F.col("lift") >= LEAST_LIFT))

    inner = terms.where("words > 2").select("n", "phrase", "words", F.explode(F.sequence(F.lit(2), F.col("words") - 1)).alias("size"))
    inner = inner.select("*", F.explode(F.sequence(F.lit(1), F.col("words") - F.col("size") + 1)).alias("first"))
    inner = inner.select("n", _part("phrase", F.col("first"), F.col("size")).alias("phrase"))
    return terms.join(inner, ["phrase", "n"], "left_anti").select(F.col("phrase").alias("term"), "words", "ads", F.col("n").alias("occurrences"), "lift")


def ad_terms(spark: SparkSession, folder: str) -> DataFrame:
    """The multi-word terms of the job ads."""
    return multi_word_terms(table(spark, folder, "ad_lines"), table(spark, folder, "stop_words"))
