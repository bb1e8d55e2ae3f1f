"""Column expressions for raw lines and text: positional fields, tokens, times, tags.

Everything here builds built-in Spark expressions, so it runs inside whole-stage code
generation and never leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A tweet token is a run of ASCII letters, digits and hyphens: everything else separates
# words, apostrophes included ("don't" gives "don" and "t").
TWEET_TOKEN = "[A-Za-z0-9-]+"
# A job-ad token also keeps the straight apostrophe, so contractions can meet stop words.
AD_TOKEN = "[A-Za-z0-9'-]+"

# Words that spelling correction leaves alone as numbers: decimal digits with an optional
# exponent, or a hexadecimal float, each with an optional sign and float/double suffix.
NUMBER_PATTERN = r"^-?([0-9]+(e-?[0-9]+)?|0x[0-9a-f]+p-?[0-9]+)[fd]?\z"

# Feed times look like "Wed Mar 04 13:05:22 -0500 2026": English day and month
# abbreviations, local time and a numeric UTC offset.
WEEKDAYS = ("Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun")
_TIME_AFTER_WEEKDAY = "MMM dd HH:mm:ss Z yyyy"

# A hashtag is a run of ASCII letters, digits and underscores right after '#'.
HASHTAG = "#([A-Za-z0-9_]+)"


def field(line: Column | str, delimiter: str, position: int) -> Column:
    """Field ``position`` (1-based) of ``line`` split at every ``delimiter``.

    Absent and empty fields are NULL; later delimiters simply end the field, so a
    delimiter inside a text cuts it. Nothing is trimmed.
    """
    col = F.col(line) if isinstance(line, str) else line
    return F.nullif(F.split_part(col, F.lit(delimiter), F.lit(position)), F.lit(""))


def first_tab_field(line: Column | str) -> Column:
    """The part of a list line before its first tab (all of it if none), NULL if empty."""
    return field(line, "\t", 1)


def scrub_text(text: Column | str, keep_apostrophes: bool = False) -> Column:
    """Every character other than ASCII letters, digits and '-' (and ``'`` when
    ``keep_apostrophes``) becomes a space."""
    col = F.col(text) if isinstance(text, str) else text
    return F.regexp_replace(col, "[^A-Za-z0-9'-]" if keep_apostrophes else "[^A-Za-z0-9-]", " ")


def fold_case(text: Column | str) -> Column:
    """Lower-case."""
    return F.lower(F.col(text) if isinstance(text, str) else text)


def trim_text(text: Column | str) -> Column:
    """Without outer spaces."""
    return F.trim(F.col(text) if isinstance(text, str) else text)


def tokenize(text: Column | str) -> Column:
    """Split scrubbed text at spaces, without empty tokens."""
    col = F.col(text) if isinstance(text, str) else text
    return F.regexp_extract_all(col, F.lit("[^ ]+"), 0)


def strip_symbols(word: Column | str) -> Column:
    """Delete every character that is not a letter or a decimal digit."""
    col = F.col(word) if isinstance(word, str) else word
    return F.regexp_replace(col, r"[^\p{L}\p{Nd}]", "")


def tokens(text: Column | str, pattern: str = TWEET_TOKEN) -> Column:
    """Lower-case tokens of ``text``: maximal runs of the characters ``pattern`` keeps.

    Equivalent to ``tokenize(trim_text(fold_case(scrub_text(text))))`` in one regular
    expression pass. Case folding happens after the characters are picked,
    so letters such as U+0130 never turn into ASCII tokens. NULL text gives NULL.
    """
    col = F.col(text) if isinstance(text, str) else text
    return F.transform(F.regexp_extract_all(col, F.lit(pattern), 0), lambda t: F.lower(t))


def is_number(word: Column | str) -> Column:
    """True when the word reads as a number and must not be spell-corrected."""
    col = F.col(word) if isinstance(word, str) else word
    return col.rlike(NUMBER_PATTERN)


def parse_feed_time(value: Column | str) -> Column:
    """Parse 'EEE MMM dd HH:mm:ss Z yyyy' into a UTC timestamp; NULL when it does not read.

    The weekday must be an English abbreviation that agrees with the local date, as a
    strict date-time parser requires. Outer spaces or any other deviation give NULL.
    """
    col = F.col(value) if isinstance(value, str) else value
    weekday = F.substring(col, 1, 3)
    rest = F.substring(col, 5, 1 << 20)
    ts = F.try_to_timestamp(rest, F.lit(_TIME_AFTER_WEEKDAY))
    # The local calendar date written in the value: month, day and year, without the offset.
    local_date = F.try_to_date(
        F.concat_ws(" ", F.substring(col, 5, 6), F.substring_index(col, " ", -1)), "MMM dd yyyy"
    )
    ok = (
        col.rlike("^(" + "|".join(WEEKDAYS) + ") ")
        & (F.date_format(local_date, "EEE") == weekday)
    )
    return F.when(ok, ts)


def utc_hour(time: Column | str) -> Column:
    """Start of the UTC hour of a timestamp, whatever the session's time zone."""
    return F.timestamp_seconds(F.floor(F.unix_timestamp(time) / 3600) * 3600)


def hashtags(text: Column | str) -> Column:
    """Distinct lower-cased hashtags of a text, as an array (empty when none)."""
    col = F.col(text) if isinstance(text, str) else text
    return F.array_distinct(F.transform(F.regexp_extract_all(col, F.lit(HASHTAG), 1), lambda t: F.lower(t)))


def sentiment_label(score: Column | str, positive: str = "Positive", negative: str = "Negative",
                    neutral: str = "Neutral") -> Column:
    """Label a summed word score: above zero positive, below zero negative, else neutral."""
    col = F.col(score) if isinstance(score, str) else score
    return F.when(col > 0, F.lit(positive)).when(col < 0, F.lit(negative)).when(col.isNotNull(), F.lit(neutral))
