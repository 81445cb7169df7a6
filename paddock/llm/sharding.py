"""Assign rows to shards by jump consistent hashing (Lamping and Veach, 2014).

A row's shard follows from its key and the number of shards alone, so no ring
or routing table is kept.  Going from n to n + 1 shards moves about one row in
n + 1, and every moved row goes into the new shard.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paddock.llm.rows import free_name
from paddock.session import stored

# Multiplier of the 64-bit linear congruential generator that the published
# algorithm draws its jumps from, as three digits of 22 bits (low to high).
DIGIT_BITS = 22
DIGIT_MASK = (1 << DIGIT_BITS) - 1
MULTIPLIER = 2862933555777941757
MULTIPLIER_DIGITS = [(MULTIPLIER >> (DIGIT_BITS * i)) & DIGIT_MASK for i in range(3)]

# Nearly every key needs far fewer jumps than this; the rest go on below.
USUAL_JUMPS = 64


def _next_state(state: Column) -> Column:
    """state * MULTIPLIER + 1 modulo 2^64.

    SQL multiplication raises an error on overflow, so the product is formed
    digit by digit; shiftleft drops what lies beyond 64 bits.
    """
    digits = [
        F.shiftrightunsigned(state, DIGIT_BITS * i).bitwiseAND(F.lit(DIGIT_MASK)) for i in range(3)
    ]
    m = MULTIPLIER_DIGITS
    low = digits[0] * m[0] + 1
    middle = digits[0] * m[1] + digits[1] * m[0] + F.shiftright(low, DIGIT_BITS)
    high = digits[0] * m[2] + digits[1] * m[1] + digits[2] * m[0] + F.shiftright(middle, DIGIT_BITS)
    return (
        low.bitwiseAND(F.lit(DIGIT_MASK))
        .bitwiseOR(F.shiftleft(middle.bitwiseAND(F.lit(DIGIT_MASK)), DIGIT_BITS))
        .bitwiseOR(F.shiftleft(high, 2 * DIGIT_BITS))
    )


def jump_hash(state: Column, shards: int) -> Column:
    """The shard, 0 to ``shards`` - 1, of a 64-bit hash."""
    if shards < 1:
        raise ValueError("at least one shard is needed")

    def jump(at: Column, _: Column) -> Column:
        state = _next_state(at["state"])
        span = F.lit(float(1 << 31)) / (F.shiftrightunsigned(state, 33) + 1).cast("double")
        landed = F.struct(
            at["target"].alias("shard"),
            ((at["target"] + 1).cast("double") * span).cast("bigint").alias("target"),
            state.alias("state"),
        )
        return F.when(at["target"] < shards, landed).otherwise(at)

    start = F.struct(
        F.lit(-1).cast("bigint").alias("shard"),
        F.lit(0).cast("bigint").alias("target"),
        state.cast("bigint").alias("state"),
    )
    # Every jump moves at least one shard on, so ``shards`` jumps always do.
    steps = F.sequence(F.lit(1), F.lit(min(shards, USUAL_JUMPS)))
    if shards <= USUAL_JUMPS:
        return F.aggregate(steps, start, jump, lambda at: at["shard"])
    rest = F.sequence(F.lit(1), F.lit(shards))
    return F.aggregate(
        steps,
        start,
        jump,
        lambda at: F.when(at["target"] >= shards, at["shard"]).otherwise(
            F.aggregate(rest, at, jump, lambda end: end["shard"])
        ),
    )


def assign_shards(df: DataFrame, key: str, shards: int, output: str = "shard") -> DataFrame:
    """Add the shard of each row; no row is moved between tasks.

    The key may be of any type that casts to text.  Rows with equal keys share
    a shard; rows without a key count as one key of their own.  An existing
    column named as ``output`` is replaced.
    """
    hashed = F.xxhash64(df[key].cast("string"))
    return df.withColumn(output, jump_hash(hashed, shards).cast("int"))


def number_within_shards(
    df: DataFrame,
    order: list[str],
    shard: str = "shard",
    output: str = "slot",
    rows_per_block: int = 100_000,
) -> DataFrame:
    """Number the rows of every shard from 0 without gaps.

    A shard may hold any share of the rows, so it is cut into blocks by a hash
    of the ``order`` columns: rows are numbered inside a block, and blocks
    follow each other by the counts of those before.  The order is therefore a
    fixed shuffle of the rows.  ``order`` should tell rows apart; rows equal in
    all of it take neighbouring numbers in any order.
    """
    df = stored(df)
    blocks = df.count() // rows_per_block + 1
    block, row, at, of, offset = (free_name(df, name) for name in ("_block", "_row", "_at", "_shard", "_offset"))
    blocked = df.withColumn(block, F.pmod(F.xxhash64(*order, F.lit("block")), F.lit(blocks)))
    counts = blocked.groupBy(F.col(shard).alias(of), F.col(block).alias(at)).agg(F.count(F.lit(1)).alias("rows"))
    before = Window.partitionBy(of).orderBy(at).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(of, at, F.coalesce(F.sum("rows").over(before), F.lit(0)).alias(offset))
    inside = Window.partitionBy(shard, block).orderBy(F.xxhash64(*order), *order)
    return (
        blocked.withColumn(row, F.row_number().over(inside))
        .join(offsets, F.col(shard).eqNullSafe(F.col(of)) & (F.col(block) == F.col(at)))
        .withColumn(output, F.col(row) - 1 + F.col(offset))
        .drop(block, row, at, of, offset)
    )
