"""SimHash fingerprints of documents, and the search for close ones.

Every term of a text votes on 128 signed bits with its hash, weighted by its squared length
so that distinctive words count for more than function words. Texts that share much of
their weight get fingerprints that differ in few bits. All steps are DataFrame expressions.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 128
# Nine in ten texts that share 75 % of their 5-word shingles or more are this close, while
# unrelated ones differ in 63 bits on average.
RADIUS = 17
BLOCKS = 6
LONGEST_WEIGHTED = 12
LOW_HALF = 0xFFFFFFFF


def _votes() -> list[Column]:
    """Sums of weights per bit. One sum holds two bits of a hash, 32 places apart, so that
    half as many sums are kept while the terms stream by."""
    sums = []
    for part in range(BITS // 64):
        for i in range(32):
            pair = F.shiftrightunsigned(f"hash{part}", i).bitwiseAND(F.lit(1 << 32 | 1))
            sums.append(F.sum(pair * F.col("weight")).alias(f"votes{part}_{i}"))
    return sums


def _signs(part: int) -> Column:
    """64 bits: set where the terms with a 1 outweigh the others."""
    total = F.col("total")
    bits = []
    for i in range(32):
        votes = F.col(f"votes{part}_{i}")
        for half, place in ((votes.bitwiseAND(F.lit(LOW_HALF)), i), (F.shiftrightunsigned(votes, 32), i + 32)):
            value = (1 << place) - (1 << 64 if place == 63 else 0)
            bits.append(F.when(half * 2 > total, F.lit(value).cast("long")).otherwise(F.lit(0).cast("long")))
    while len(bits) > 1:
        bits = [a.bitwiseOR(b) for a, b in zip(bits[::2], bits[1::2])]
    return bits[0]


def simhash(texts: DataFrame, *id_cols: str, text_col: str = "text") -> DataFrame:
    """(id columns, bits0, bits1): the two halves of the fingerprint of each document.

    Rows that share their ids are parts of one document, so repeated rows do not change
    its fingerprint; null ids are one document too. A text without words, or a null one,
    has no set bits. Terms are runs of non-space characters in lower case. A document may
    weigh up to 4 billion, about 30 million long words.
    """
    terms = F.explode(F.split(F.lower(F.coalesce(F.col(text_col), F.lit(""))), r"\s+")).alias("term")
    size = F.least(F.length("term"), F.lit(LONGEST_WEIGHTED)).cast("long")
    hashed = texts.select(*id_cols, terms).select(
        *id_cols,
        *[F.xxhash64(F.lit(part), "term").alias(f"hash{part}") for part in range(BITS // 64)],
        (size * size).alias("weight"),
    )
    votes = hashed.groupBy(*id_cols).agg(F.sum("weight").alias("total"), *_votes())
    return votes.select(*id_cols, *[_signs(part).alias(f"bits{part}") for part in range(BITS // 64)])


def as_text(*bits: Column) -> Column:
    """A fingerprint as 32 hexadecimal digits."""
    return F.lower(F.concat(*[F.lpad(F.hex(b), 16, "0") for b in bits]))


def distance(left: list[Column], right: list[Column]) -> Column:
    """The number of bits in which two fingerprints differ."""
    return reduce(Column.__add__, [F.bit_count(a.bitwiseXOR(b)) for a, b in zip(left, right, strict=True)])


def likeness(left: list[Column], right: list[Column]) -> Column:
    """The share of equal bits, from 0 to 1."""
    return 1 - distance(left, right) / F.lit(float(BITS))


def _blocks(radius: int, blocks: int) -> list[tuple[list[int], int]]:
    """(bit places, radius) of each block that is searched.

    The radii add up so that fingerprints within ``radius`` bits of each other are within
    the block's own radius in at least one of these blocks.
    """
    edges = [BITS * k // blocks for k in range(blocks + 1)]
    each, more = divmod(radius, blocks)
    found = [(list(range(a, b)), each if k <= more else each - 1) for k, (a, b) in enumerate(zip(edges, edges[1:]))]
    return [(places, near) for places, near in found if near >= 0]


def _halves(value: int) -> list[int]:
    """128 bits as two signed numbers."""
    parts = [value >> 64 * p & (1 << 64) - 1 for p in range(BITS // 64)]
    return [x - (1 << 64) if x >> 63 else x for x in parts]


def close_fingerprints(queries: DataFrame, fingerprints: DataFrame, radius: int = RADIUS, blocks: int = BLOCKS) -> DataFrame:
    """All fingerprints within ``radius`` bits of each query fingerprint.

    Both tables hold (bits0, bits1); other columns are ignored and equal fingerprints are
    one. Returns distinct (query0, query1, bits0, bits1, distance) rows, the query's own
    fingerprint included when it is in the table. The table is looked up by each of
    ``blocks`` blocks, and a query asks for all values near its own block: fewer blocks give
    more values to ask for, more blocks give more fingerprints to compare.
    """
    searched = _blocks(radius, blocks)
    masks = [_halves(sum(1 << p for p in places)) for places, _ in searched]
    asks = [
        (k, *masks[k], *_halves(sum(1 << p for p in flipped)))
        for k, (places, near) in enumerate(searched)
        for n in range(near + 1)
        for flipped in combinations(places, n)
    ]
    values = ", ".join(f"({k}, {', '.join(f'{x}L' for x in rest)})" for k, *rest in asks)
    flips = queries.sparkSession.sql(f"select * from values {values} as flips(block, mask0, mask1, flip0, flip1)")
    part = lambda bits, mask: F.col(bits).bitwiseAND(mask)

    keys = [F.xxhash64(F.lit(k), part("bits0", F.lit(a).cast("long")), part("bits1", F.lit(b).cast("long"))) for k, (a, b) in enumerate(masks)]
    table = fingerprints.select("bits0", "bits1").dropna().distinct().select("bits0", "bits1", F.explode(F.array(*keys)).alias("key"))
    asked = queries.select(F.col("bits0").alias("query0"), F.col("bits1").alias("query1")).dropna().distinct().crossJoin(F.broadcast(flips))
    wanted = [part(f"query{p}", F.col(f"mask{p}")).bitwiseXOR(F.col(f"flip{p}")) for p in range(BITS // 64)]
    asked = asked.select("query0", "query1", "block", F.xxhash64("block", *wanted).alias("key"))

    differ = [F.col(f"query{p}").bitwiseXOR(F.col(f"bits{p}")) for p in range(BITS // 64)]
    within = lambda k: sum(F.bit_count(x.bitwiseAND(F.lit(m).cast("long"))) for x, m in zip(differ, masks[k])) <= searched[k][1]
    # A pair that meets in several blocks counts in the first one.
    first = F.coalesce(*[F.when(within(k), k) for k in range(len(searched))])
    apart = distance([F.col("query0"), F.col("query1")], [F.col("bits0"), F.col("bits1")])
    pairs = asked.join(table, "key").where((apart <= radius) & (F.col("block") == first))
    return pairs.select("query0", "query1", "bits0", "bits1", apart.alias("distance"))
