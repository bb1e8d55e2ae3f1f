"""The keyword job and its building blocks: one bag of normalized words per job ad.

Each export line is split at ',' into an id (field 1) and a text (field 2); later fields
are dropped, so a comma inside a text cuts it. Tokens are runs of ASCII letters, digits,
apostrophes and '-', lower-cased. Tokens equal to a stop-list entry are removed; the
rest are the ad's content words. The full job then stems every content word and
corrects the stem against the dictionary, and groups the results into one bag per id
(rows sharing an id merge; ids are case-sensitive and NULL ids form one group).

Stemming and correction run once per distinct word; the per-word results are joined
back to the token stream, which is the only large input. Where words are grouped by ad,
the ad texts are dealt by id before they are split, so a text is moved once and its many
words never are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordmill.functions.stemming import stem_words
from wordmill.functions.text import AD_TOKEN, tokens
from wordmill.operators.shared_tables import SharedTables
from wordmill.operators.spelling import classify_words, correct_words, nearest_entries
from wordmill.plans.tables import table
from wordmill.session import checkpoint_dir
from wordmill.sources.lines import dictionary, parse_ad_lines, read_lines, stop_words
from wordmill.sources.sinks import bag_lines, write_lines

WORDS_TO_SEND = 1_000_000  # the largest vocabulary that is sent to every task
ADS_PER_TASK = 2_000

# ---------------------------------------------------------------------------------------
# Building blocks on DataFrames


def ad_token_rows(ads: DataFrame, carry: tuple[str, ...] = ("id",)) -> DataFrame:
    """One row per token occurrence of the ad texts, with the ``carry`` columns and ``word``."""
    return ads.select(*carry, F.explode(tokens("text", AD_TOKEN)).alias("word"))


def mark_stop_words(toks: DataFrame, stop: DataFrame) -> DataFrame:
    """Left outer join of tokens with stop entries: ``stop_word`` is the equal entry, one
    row per equal entry, or NULL when there is none."""
    entries = stop.where(F.col("word").isNotNull()).select(F.col("word").alias("stop_word"))
    return toks.join(entries, toks["word"] == entries["stop_word"], "left")


def filter_unmatched(marked: DataFrame) -> DataFrame:
    """Rows of ``mark_stop_words`` whose token equals no stop entry, as (id, word)."""
    return marked.where(F.col("stop_word").isNull()).drop("stop_word")


def remove_stop_words(toks: DataFrame, stop: DataFrame) -> DataFrame:
    """Tokens equal to no stop entry (exact match), every occurrence kept: the outer join
    and NULL filter of ``filter_unmatched(mark_stop_words(...))`` as one anti-join."""
    return toks.join(stop.where(F.col("word").isNotNull()).select("word").distinct(), "word", "left_anti")


def content_tokens(lines: DataFrame, stop_lines: DataFrame, carry: tuple[str, ...] = ("id",)) -> DataFrame:
    """Content-word occurrences of raw export lines: ``carry`` columns and ``word``."""
    return remove_stop_words(ad_token_rows(parse_ad_lines(lines), carry), stop_words(stop_lines))


def dealt_by_id(ads: DataFrame, count: int) -> DataFrame:
    """``count`` rows with all rows of an id in one partition, and few ads in each.

    An ad becomes hundreds of word rows later on. The number of partitions therefore follows
    the ads: by the size of their texts, a task would get more words than its memory holds.
    """
    return ads.repartition(max(ads.sparkSession.sparkContext.defaultParallelism, count // ADS_PER_TASK), "id")


def content_tokens_by_id(lines: DataFrame, stop_lines: DataFrame, null_ids: bool = True) -> DataFrame:
    """``content_tokens`` with all rows of an id in one partition, so that grouping them by id,
    or by id and word, moves no word. Rows without an id are left out if ``null_ids`` is false."""
    ads = parse_ad_lines(lines).select("id", "text").where(F.col("text").isNotNull())
    ads = ads if null_ids else ads.where(F.col("id").isNotNull())
    return remove_stop_words(ad_token_rows(dealt_by_id(ads, lines.count())), stop_words(stop_lines))


def per_word(words: DataFrame) -> DataFrame:
    """A table with one row per distinct word, ready to be joined to a token stream:
    sent to every task, unless the vocabulary is too large for that."""
    return F.broadcast(words) if words.count() <= WORDS_TO_SEND else words


def bags(toks: DataFrame, id_col: str = "id", word_col: str = "word") -> DataFrame:
    """One row per id: ``words``, all its words with repeats, sorted by code point.

    Occurrences are first counted per (id, word), so that only an id's distinct words are
    held together; the bag is then rebuilt from (word, count) pairs.
    """
    counts = toks.groupBy(id_col, word_col).agg(F.count(F.lit(1)).alias("n"))
    return bags_from_counts(counts, id_col, word_col)


def bags_from_counts(counts: DataFrame, id_col: str = "id", word_col: str = "word", n_col: str = "n") -> DataFrame:
    """Bags from (id, word, n) occurrence counts: each word repeated n times, sorted."""
    per_id = counts.groupBy(id_col).agg(F.sort_array(F.collect_list(F.struct(word_col, n_col))).alias("_wc"))
    return per_id.select(
        id_col,
        F.flatten(F.transform("_wc", lambda x: F.array_repeat(x[word_col], x[n_col].cast("int")))).alias("words"),
    )


def stem_map(vocab: DataFrame) -> DataFrame:
    """Distinct ``word`` → ``stem``, materialized in the shared checkpoint folder.

    The stemmer is a long chain of projections; materializing cuts it off, so joins and
    filters on ``stem`` later on do not drag the whole chain into their conditions.
    """
    checkpoint_dir(vocab.sparkSession)
    return stem_words(vocab.select("word").distinct()).checkpoint(eager=True)


def keyword_map(vocab: DataFrame, dictionary_df: DataFrame) -> DataFrame:
    """Distinct content ``word`` → ``keyword``: its stem, spelling-corrected."""
    stems = stem_map(vocab)
    fixes = correct_words(stems.select(F.col("stem").alias("word")).distinct(), dictionary_df)
    return stems.join(fixes.select(F.col("word").alias("stem"), "corrected"), "stem").select(
        "word", F.col("corrected").alias("keyword")
    )


def keyword_bags(lines: DataFrame, stop_lines: DataFrame, dict_lines: DataFrame, every_ad: bool = False) -> DataFrame:
    """The keyword job on DataFrames: per ad id, its stemmed and corrected content words."""
    mapping = keyword_map(vocabulary(lines, stop_lines), dictionary(dict_lines))
    out = replaced_bags(lines, stop_lines, mapping, "keyword")
    if every_ad:
        ids = parse_ad_lines(lines).select("id").distinct()
        out = ids.join(out, ids["id"].eqNullSafe(out["id"]), "left").select(
            ids["id"], F.coalesce(out["words"], F.array().cast("array<string>")).alias("words")
        )
    return out


def vocabulary(lines: DataFrame, stop_lines: DataFrame) -> DataFrame:
    """Every distinct content word of the ads, stored in the shared folder."""
    words = content_tokens(lines, stop_lines).select("word").distinct()
    return SharedTables(lines.sparkSession).store("vocabulary", words)


def replaced_bags(lines: DataFrame, stop_lines: DataFrame, mapping: DataFrame, new_word: str) -> DataFrame:
    """Bags of the ads' content words, every word replaced by its ``new_word`` in ``mapping``."""
    mapping = SharedTables(lines.sparkSession).store("mapping", mapping.select("word", new_word))
    toks = content_tokens_by_id(lines, stop_lines).join(per_word(mapping), "word")
    return bags(toks.select("id", F.col(new_word).alias("word")))


def id_word_counts(lines: DataFrame, stop_lines: DataFrame) -> DataFrame:
    """(id, word, n): content-word occurrences per non-NULL id, rows sharing an id merged."""
    toks = content_tokens_by_id(lines, stop_lines, null_ids=False)
    return toks.groupBy("id", "word").agg(F.count(F.lit(1)).alias("n"))


# ---------------------------------------------------------------------------------------
# Queries over a folder of tables


def _ads(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "ad_lines")


def parse_ad_lines_query(spark: SparkSession, folder: str) -> DataFrame:
    """Export lines split into (id, text) by position."""
    return parse_ad_lines(_ads(spark, folder))


def load_dictionary(spark: SparkSession, folder: str) -> DataFrame:
    """The spelling dictionary as a set of whole-line entries."""
    return dictionary(table(spark, folder, "dict_words"))


def ad_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Every ad token occurrence: id, word."""
    return ad_token_rows(parse_ad_lines(_ads(spark, folder)))


def ad_tokens_marked(spark: SparkSession, folder: str) -> DataFrame:
    """Every ad token with the stop entry it equals (NULL if none)."""
    toks = ad_token_rows(parse_ad_lines(_ads(spark, folder)))
    return mark_stop_words(toks, stop_words(table(spark, folder, "stop_words"))).select("id", "word", "stop_word")


def ad_content_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Ad tokens without stop words: id, word."""
    return content_tokens(_ads(spark, folder), table(spark, folder, "stop_words")).select("id", "word")


def ad_content_bags(spark: SparkSession, folder: str) -> DataFrame:
    """Per ad id, its sorted content words: the keyword job without stemming and correction."""
    return bags(content_tokens_by_id(_ads(spark, folder), table(spark, folder, "stop_words")))


def keyword_bag_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The text lines the keyword job writes, 'id<TAB>{(w1),(w2),...}', for content bags."""
    return bag_lines(ad_content_bags(spark, folder))


def run_content_bag_job(spark: SparkSession, exports: str, stop: str, output: str, fmt: str = "parquet") -> DataFrame:
    """Content bags file to file: read exports and stop list from the given locations
    (line tables, or text files with ``fmt='text'``) and write one bag line per id to
    ``output``, replacing earlier output."""
    out = bags(content_tokens_by_id(read_lines(spark, exports, fmt), read_lines(spark, stop, fmt)))
    write_lines(bag_lines(out), output)
    return out


def run_keyword_job(spark: SparkSession, exports: str, stop: str, dict_path: str, output: str,
                    every_ad: bool = False, fmt: str = "parquet") -> DataFrame:
    """The keyword job file to file: read exports, stop list and dictionary (line tables,
    or text files with ``fmt='text'``), tokenize, remove stop words, stem, correct, and
    write one 'id<TAB>{(w1),...}' line per ad id to ``output``, replacing earlier output."""
    out = keyword_bags(read_lines(spark, exports, fmt), read_lines(spark, stop, fmt), read_lines(spark, dict_path, fmt),
                       every_ad)
    write_lines(bag_lines(out), output)
    return out


def stem_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct ad content word and its stem."""
    toks = content_tokens(_ads(spark, folder), table(spark, folder, "stop_words"))
    return stem_words(toks.select("word").distinct())


def stem_ad_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Every content-token occurrence with its stem: id, word, stem."""
    ads, stop = _ads(spark, folder), table(spark, folder, "stop_words")
    stems = SharedTables(spark).store("stems", stem_map(vocabulary(ads, stop)))
    return content_tokens(ads, stop).join(per_word(stems), "word").select("id", "word", "stem")


def stem_families(spark: SparkSession, folder: str) -> DataFrame:
    """Per stem, the distinct surface words that reduce to it (sorted) and how many."""
    toks = content_tokens(_ads(spark, folder), table(spark, folder, "stop_words"))
    return stem_map(toks.select("word")).groupBy("stem").agg(
        F.sort_array(F.collect_list("word")).alias("words"), F.count(F.lit(1)).alias("n_words")
    )


def content_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct content word: number, known or unknown, with occurrences and ads."""
    toks = content_tokens(_ads(spark, folder), table(spark, folder, "stop_words"))
    per_id = toks.groupBy("id", "word").agg(F.count(F.lit(1)).alias("n"))
    per_word = per_id.groupBy("word").agg(F.sum("n").alias("occurrences"), F.count("id").alias("ads"))
    kinds = classify_words(per_word, dictionary(table(spark, folder, "dict_words")))
    return kinds.select("word", "kind", "occurrences", "ads")


def _unknown_words(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    toks = content_tokens(_ads(spark, folder), table(spark, folder, "stop_words"))
    dict_df = dictionary(table(spark, folder, "dict_words"))
    kinds = classify_words(toks.select("word").distinct(), dict_df)
    return kinds.where(F.col("kind") == "unknown").select("word"), dict_df


def nearest_dictionary_word(spark: SparkSession, folder: str) -> DataFrame:
    """Every unknown content word with its closest dictionary entry and the distance."""
    unknown, dict_df = _unknown_words(spark, folder)
    return nearest_entries(unknown, dict_df)


def approx_nearest_dictionary_word(spark: SparkSession, folder: str) -> DataFrame:
    """A closest dictionary entry of every unknown word and the distance. Which of several
    equally close entries it is stays open, which spares about a third of the search."""
    unknown, dict_df = _unknown_words(spark, folder)
    return nearest_entries(unknown, dict_df, lowest=False)


def correct_ad_words(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct content word: its correction, the rule applied, distance, occurrences."""
    toks = content_tokens(_ads(spark, folder), table(spark, folder, "stop_words"))
    occ = toks.groupBy("word").agg(F.count(F.lit(1)).alias("occurrences"))
    occ = SharedTables(spark).store("occurrences", occ)
    fixes = correct_words(occ.select("word"), dictionary(table(spark, folder, "dict_words")))
    return fixes.join(occ, "word").select("word", "corrected", "rule", "distance", "occurrences")


def ad_corrected_bags(spark: SparkSession, folder: str) -> DataFrame:
    """Per ad id, its content words spelling-corrected without stemming."""
    ads, stop = _ads(spark, folder), table(spark, folder, "stop_words")
    fixes = correct_words(vocabulary(ads, stop), dictionary(table(spark, folder, "dict_words")))
    return replaced_bags(ads, stop, fixes, "corrected")


def ad_keyword_bags(spark: SparkSession, folder: str) -> DataFrame:
    """Per ad id, its content words stemmed and spelling-corrected: the keyword job."""
    return keyword_bags(_ads(spark, folder), table(spark, folder, "stop_words"), table(spark, folder, "dict_words"))


def ad_keyword_bags_every_ad(spark: SparkSession, folder: str) -> DataFrame:
    """The keyword job with a row for every ad id; ads without content words get '{}'."""
    return keyword_bags(_ads(spark, folder), table(spark, folder, "stop_words"), table(spark, folder, "dict_words"),
                        every_ad=True)
