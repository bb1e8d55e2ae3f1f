"""The project's suffix-stripping stemmer, as staged Spark column expressions.

It follows Porter's algorithm ("An algorithm for suffix stripping", Program 14(3), 1980)
with these departures:

* words are lower-cased and every character that is not a letter or digit is deleted;
  words of at most two characters are then left alone;
* one leading ``kilo micro milli intra ultra mega nano pico pseudo`` is removed first
  (the result may be empty);
* a ``y`` is a vowel unless it is the first letter or follows a, e, i, o or u, so the
  second ``y`` of ``yy`` is a vowel; digits are consonants;
* a suffix matches only when the word is strictly longer than it;
* in step 1b, any doubled final letter other than l, s, z is halved, vowels too;
* step 2 adds ``iser→ize`` and ``isation→ize``, step 3 ``alise→al``, step 4 drops ``sion``
  and ``tion`` whole and also ``ise``; in steps 2 to 4 a suffix whose condition fails
  falls through to the later rules;
* ``cvc`` is false for a three-letter word starting with ``y``.

Vowel tests are done on a masked copy of the word in which every consonant ``y`` is
replaced by ``#``: ``y`` is a consonant exactly when it starts the word or follows one of
a, e, i, o, u, which a single regular expression finds. On the mask, the measure ``m``
is the number of ``[aeiouy][^aeiouy]`` matches, and the mask of a prefix is the prefix of
the mask, so every condition is a plain string test.

Each stage is its own ``select``: a stage reads its input many times, and separate
projections keep every input computed once. Run the stemmer over distinct words and join
the result back; materialize it before filtering or joining on the stem, because
pushing a predicate through the stages would inline them into one huge expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Leading parts removed before suffix stripping (at most one, first match in this order).
PREFIXES = ("kilo", "micro", "milli", "intra", "ultra", "mega", "nano", "pico", "pseudo")

# Step 2: (suffix, replacement) when the measure of the rest is above 0.
STEP2_RULES = (
    ("ational", "ate"), ("tional", "tion"), ("enci", "ence"), ("anci", "ance"), ("izer", "ize"),
    ("iser", "ize"), ("abli", "able"), ("alli", "al"), ("entli", "ent"), ("eli", "e"),
    ("ousli", "ous"), ("ization", "ize"), ("isation", "ize"), ("ation", "ate"), ("ator", "ate"),
    ("alism", "al"), ("iveness", "ive"), ("fulness", "ful"), ("ousness", "ous"), ("aliti", "al"),
    ("iviti", "ive"), ("biliti", "ble"),
)
# Step 3: (suffix, replacement) when the measure of the rest is above 0.
STEP3_RULES = (
    ("icate", "ic"), ("ative", ""), ("alize", "al"), ("alise", "al"), ("iciti", "ic"),
    ("ical", "ic"), ("ful", ""), ("ness", ""),
)
# Step 4: suffixes dropped when the measure of the rest is above 1.
STEP4_SUFFIXES = (
    "al", "ance", "ence", "er", "ic", "able", "ible", "ant", "ement", "ment", "ent", "sion",
    "tion", "ou", "ism", "ate", "iti", "ous", "ive", "ize", "ise",
)



def _S() -> Column:
    """The word as the current stage sees it."""
    return F.col("_s")


def _T() -> Column:
    """The masked word of the current stage."""
    return F.col("_t")


def _len(c: Column) -> Column:
    return F.length(c)


def _cut(c: Column, k: int) -> Column:
    """``c`` without its last ``k`` characters."""
    return F.left(c, F.length(c) - F.lit(k))


def _ends(c: Column, suffix: str) -> Column:
    """``c`` ends with ``suffix`` and is strictly longer than it."""
    return c.endswith(suffix) & (F.length(c) > F.lit(len(suffix)))


def _mask(c: Column) -> Column:
    """Replace every consonant ``y`` (first letter, or after a, e, i, o, u) by ``#``."""
    return F.regexp_replace(c, "(^|[aeiou])y", "$1#")


def _measure(masked: Column) -> Column:
    """Number of vowel-to-consonant transitions of a masked word."""
    return ((F.length(masked) - F.length(F.regexp_replace(masked, "[aeiouy][^aeiouy]", ""))) / 2).cast("int")


def _has_vowel(masked: Column) -> Column:
    return masked.rlike("[aeiouy]")


def _cvc(masked: Column) -> Column:
    """Consonant, vowel, consonant at the end, the last not w, x or y; for exactly three
    letters the first must be a consonant that is not ``y``."""
    return masked.rlike("^[^aeiouy#][aeiouy][^aeiouwxy#]$|.[^aeiouy][aeiouy][^aeiouwxy#]$")


def _with_mask(df: DataFrame, keep: list[str]) -> DataFrame:
    return df.select(*keep, "_s", _mask(_S()).alias("_t"))


def _rules(rules, measure_above: int) -> Column:
    """First rule whose suffix ends the word and whose condition holds; else unchanged."""
    expr = None
    for suffix, replacement in rules:
        k = len(suffix)
        cond = _ends(_S(), suffix) & (_measure(_cut(_T(), k)) > F.lit(measure_above))
        value = F.concat(_cut(_S(), k), F.lit(replacement)) if replacement else _cut(_S(), k)
        expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    return expr.otherwise(_S())


def stem_words(df: DataFrame, word_col: str = "word", stem_col: str = "stem") -> DataFrame:
    """Add ``stem_col`` holding the stem of ``word_col``; all other columns are kept.

    NULL stays NULL and an empty word stays empty.
    """
    keep = [c for c in df.columns if c != stem_col]
    cleaned = F.regexp_replace(F.lower(F.col(word_col)), r"[^\p{L}\p{Nd}]", "")
    # Clean; words of at most two characters are finished.
    d = df.select(*keep, cleaned.alias("_clean"))
    d = d.select(
        *keep, "_clean", (F.length("_clean") <= 2).alias("_short"),
        F.regexp_replace("_clean", "^(" + "|".join(PREFIXES) + ")", "").alias("_s"),
    )
    keep = [*keep, "_clean", "_short"]

    # Step 1a: plurals.
    d = d.select(
        *keep,
        F.when(_ends(_S(), "sses") | _ends(_S(), "ies"), _cut(_S(), 2))
        .when(_S().endswith("s") & ~_S().endswith("ss"), _cut(_S(), 1))
        .otherwise(_S()).alias("_s"),
    )
    # Step 1b: eed / ed / ing; remember whether ed or ing was removed.
    d = _with_mask(d, keep)
    eed = _ends(_S(), "eed")
    ed = _ends(_S(), "ed") & _has_vowel(_cut(_T(), 2))
    ing = ~_ends(_S(), "ed") & _ends(_S(), "ing") & _has_vowel(_cut(_T(), 3))
    d = d.select(
        *keep,
        F.when(eed, F.when(_measure(_cut(_T(), 3)) > 0, _cut(_S(), 1)).otherwise(_S()))
        .when(ed, _cut(_S(), 2)).when(ing, _cut(_S(), 3)).otherwise(_S()).alias("_s"),
        (~eed & (ed | ing)).alias("_cut_ending"),
    )
    # Step 1b repair, only after removing ed or ing.
    d = d.select(*keep, "_s", "_cut_ending", _mask(_S()).alias("_t"))
    last, before_last = F.substring(_S(), -1, 1), F.substring(_S(), -2, 1)
    d = d.select(
        *keep,
        F.when(~F.col("_cut_ending") | (_len(_S()) == 1), _S())
        .when(_ends(_S(), "at") | _ends(_S(), "bl") | _ends(_S(), "iz"), F.concat(_S(), F.lit("e")))
        .when((last == before_last) & ~_S().rlike("[lsz]$"), _cut(_S(), 1))
        .when((_measure(_T()) == 1) & _cvc(_T()), F.concat(_S(), F.lit("e")))
        .otherwise(_S()).alias("_s"),
    )
    # Step 1c: final y after a vowel-bearing stem becomes i.
    d = _with_mask(d, keep)
    d = d.select(
        *keep,
        F.when(_ends(_S(), "y") & _has_vowel(_cut(_T(), 1)), F.concat(_cut(_S(), 1), F.lit("i"))).otherwise(_S()).alias("_s"),
    )
    # Steps 2 and 3: suffix replacements.
    d = _with_mask(d, keep)
    d = d.select(*keep, _rules(STEP2_RULES, 0).alias("_s"))
    d = _with_mask(d, keep)
    d = d.select(*keep, _rules(STEP3_RULES, 0).alias("_s"))
    # Step 4: suffix removal.
    d = _with_mask(d, keep)
    d = d.select(*keep, _rules([(s, "") for s in STEP4_SUFFIXES], 1).alias("_s"))
    # Step 5a: final e.
    d = _with_mask(d, keep)
    m = _measure(_T())
    drop_e = _S().endswith("e") & ((m > 1) | ((m == 1) & ~_cvc(_cut(_T(), 1))))
    d = d.select(*keep, F.when(drop_e, _cut(_S(), 1)).otherwise(_S()).alias("_s"))
    # Step 5b: ll becomes l when m > 1.
    d = _with_mask(d, keep)
    d = d.select(*keep, F.when(_S().endswith("ll") & (_measure(_T()) > 1), _cut(_S(), 1)).otherwise(_S()).alias("_s"))
    out = [c for c in keep if c not in ("_clean", "_short")]
    return d.select(*out, F.when(F.col("_short"), F.col("_clean")).otherwise(_S()).alias(stem_col))
