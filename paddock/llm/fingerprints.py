"""SimHash fingerprints of documents and search within a Hamming radius.

Every word of a text is taken together with the next one.  Each such pair is
hashed to as many bits as the fingerprint has and votes on each of them, as many
times as it occurs.  Documents that share much text get fingerprints that differ in few bits.  All
of it is built-in SQL functions, and no row leaves its task.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Bits of one bigint; a fingerprint is an array of WORDS of them.  With 256 bits
# the likeness of two documents is off by about 0.03, with 64 by twice as much.
WORD_BITS = 64
WORDS = 4
# White space parts words.  In scripts written without it (Thai, Lao, Burmese,
# Khmer, Japanese, Chinese) each character counts as a word.
WORD_END = r"\s+|(?<=[\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3040-\u30FF\u3400-\u9FFF\x{20000}-\x{3FFFF}])"
# Two counters of 32 bits share one bigint; no text has more words than they can count.
HALF = WORD_BITS // 2
COUNTERS = (1 << HALF) | 1


def _majority() -> Column:
    """The bits that more than half of the ``terms`` voted for, from the sums ``votes0`` to ``votes31``."""
    bits = []
    for i in range(HALF):
        low = F.col(f"votes{i}").bitwiseAND(F.lit((1 << HALF) - 1))
        for place, votes in ((i, low), (i + HALF, F.shiftrightunsigned(f"votes{i}", HALF))):
            value = (1 << place) - (1 << WORD_BITS if place == WORD_BITS - 1 else 0)
            bits.append(F.when(votes * 2 > F.col("terms"), F.lit(value)).otherwise(F.lit(0)).cast("bigint"))
    return reduce(Column.bitwiseOR, bits)


def fingerprint_texts(df: DataFrame, keep: list[str], text: str = "text", output: str = "fingerprint") -> DataFrame:
    """The ``keep`` columns and the fingerprint of a text column, an array of bigints.

    Equal texts have equal fingerprints; a missing text counts as empty, and an empty
    one has the fingerprint of one empty word.  Text is read whole, at any length.
    Rows that are equal in ``keep`` and text become one.

    Votes are added up in the task that reads the text.  Where ``df`` is partitioned
    by a column of ``keep``, nothing is shuffled.
    """
    # Names of its own for each column, so that none can clash.
    names = [f"keep{i}" for i in range(len(keep))]
    kept = [df[c].alias(name) for c, name in zip(keep, names)]
    value = F.coalesce(df[text], F.lit(""))
    words = df.select(*kept, F.xxhash64(value).alias("same"), F.split(value, WORD_END).alias("words"))
    # Each word with the next one; the last stands alone.
    pairs = words.select(*names, "same", F.expr("inline(arrays_zip(words, slice(words, 2, size(words))))").alias("word", "next"))
    hashed = pairs.select(*names, "same", F.xxhash64("word", "next").alias("pair")).select(
        "*", F.explode(F.array(*map(F.lit, range(WORDS)))).alias("part")
    )
    bits = hashed.withColumn("bits", F.xxhash64("pair", "part"))
    votes = [F.sum(F.shiftrightunsigned("bits", i).bitwiseAND(F.lit(COUNTERS))).alias(f"votes{i}") for i in range(HALF)]
    counted = bits.groupBy(*names, "same", "part").agg(F.count(F.lit(1)).alias("terms"), *votes)
    parts = [F.max(F.when(F.col("part") == i, F.col("bits"))) for i in range(WORDS)]
    prints = counted.select(*names, "same", "part", _majority().alias("bits")).groupBy(*names, "same").agg(F.array(*parts).alias("bits"))
    return prints.select(*[F.col(name).alias(c) for c, name in zip(keep, names)], F.col("bits").alias(output))


def as_hex(fingerprint: Column) -> Column:
    """A fingerprint as lowercase hexadecimal digits, 16 for each bigint."""
    return F.lower(F.array_join(F.transform(fingerprint, lambda w: F.lpad(F.hex(w), 16, "0")), ""))


def distance(a: Column, b: Column) -> Column:
    """Number of bits in which two fingerprints differ."""
    differing = F.zip_with(a, b, lambda x, y: F.bit_count(x.bitwiseXOR(y)))
    return F.aggregate(differing, F.lit(0), lambda total, bits: total + bits)


def likeness(a: Column, b: Column) -> Column:
    """Share of equal bits, 0 to 1."""
    return 1 - distance(a, b) / F.lit(float(WORDS * WORD_BITS))


def _masks(blocks: int, radius: int) -> list[list[int]]:
    """Bit masks of every choice of ``blocks - radius`` blocks of the fingerprint."""
    bits = WORDS * WORD_BITS
    edges = [bits * i // blocks for i in range(blocks + 1)]
    parts = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    masks = [sum(chosen).to_bytes(bits // 8, "little") for chosen in combinations(parts, blocks - radius)]
    return [
        [int.from_bytes(m[i : i + 8], "little", signed=True) for i in range(0, len(m), 8)] for m in masks
    ]


def within_radius(
    queries: DataFrame, corpus: DataFrame, radius: int = 3, blocks: int = 5, column: str = "fingerprint"
) -> DataFrame:
    """All pairs of distinct fingerprints of two tables at most ``radius`` bits apart.

    The bits are cut into blocks.  Two fingerprints within the radius agree on
    at least ``blocks - radius`` whole blocks, so one table is kept for each
    such choice of blocks, keyed by the bits in them; a lookup in every table
    finds every partner, and counting the differing bits settles each.

    Returns ``query``, ``match`` and ``distance``, each pair once.  Rows with
    the same fingerprint count once, so groups of copies add no pairs; missing
    fingerprints match nothing.  More blocks make longer keys and more tables.
    """
    if not 0 <= radius < blocks <= WORDS * WORD_BITS:
        raise ValueError("the radius must be smaller than the number of blocks")
    masks = F.array(*[F.array(*[F.lit(word) for word in m]) for m in _masks(blocks, radius)])

    def tables(df: DataFrame, name: str) -> DataFrame:
        distinct = df.select(F.col(column).alias(name)).where(F.col(name).isNotNull()).distinct()
        bits = F.zip_with(name, "mask", lambda word, mask: word.bitwiseAND(mask))
        return distinct.select(name, F.posexplode(masks).alias("table", "mask")).select(
            name, "table", F.xxhash64(bits).alias("bits")
        )

    return (
        tables(queries, "query")
        .join(tables(corpus, "match"), ["table", "bits"])
        .withColumn("distance", distance(F.col("query"), F.col("match")))
        .where(F.col("distance") <= radius)
        .select("query", "match", "distance")
        .distinct()
    )
