"""Groups of near copies by SimHash fingerprints.

A document's fingerprint has 64 bits, voted on by its word shingles.  Links
between fingerprints a few bits apart are found with an inverted index of their
bytes by position, and documents that links connect form a group.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.llm.components import connected_components
from paddock.llm.rows import document_key, free_name
from paddock.session import stored

HASH_SEED = 42
BYTES = 8
# Fingerprints that share a posting are compared in cells of twice as many.
CELL_ROWS = 4096


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """SimHash of a text over runs of words, as an unsigned number.

    ASCII letters are lower-cased and words are what ASCII white space
    separates.  A text with fewer words than a run is one run; without any
    word the fingerprint is zero.  A bit is set if it is in more than half of
    the hashes, repeats counted.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    last = min(shingle_words, len(words)) - 1
    spans = zip(starts[: len(starts) - last].tolist(), ends[last:].tolist())
    digest = xxhash.xxh64_digest
    hashes = b"".join([digest(joined[a:b], HASH_SEED) for a, b in spans])
    bits = np.unpackbits(np.frombuffer(hashes, np.uint8).reshape(-1, BYTES), axis=1)
    majority = 2 * bits.sum(axis=0, dtype=np.int64) > len(bits)
    return int.from_bytes(np.packbits(majority).tobytes(), "big")


def add_fingerprints(df: DataFrame, text: str, keep: list[str], shingle_words: int = 3) -> DataFrame:
    """The ``keep`` columns with ``fingerprint``, the SimHash as a (signed) bigint."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = [fingerprint(t.as_py(), shingle_words) for t in batch.column(0)]
            signed = pa.array(np.array(made, np.uint64).view(np.int64))
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], signed], [*keep, "fingerprint"])

    schema = df.select(*keep, F.lit(0).cast("bigint").alias("fingerprint")).schema
    return df.select(F.col(text).alias("_text"), *keep).mapInArrow(run, schema)


def position_groups(max_bits: int) -> list[tuple[int, ...]]:
    """Sets of byte positions such that any two linked fingerprints agree on one.

    With at most ``max_bits`` differing bits at least 8 - ``max_bits`` bytes are
    equal.  For 3 bits, every 5 of the 8 positions contain one of the 14 sets of
    four whose numbers have the exclusive-or zero.
    """
    if not 0 <= max_bits < BYTES:
        raise ValueError("between 0 and 7 bits can be looked up by shared bytes")
    if max_bits == 3:
        return [p for p in combinations(range(BYTES), 4) if p[0] ^ p[1] ^ p[2] ^ p[3] == 0]
    return list(combinations(range(BYTES), BYTES - max_bits))


def _mask(positions: tuple[int, ...]) -> int:
    value = sum(0xFF << (8 * p) for p in positions)
    return value - (1 << 64) if value >> 63 else value


def links_in_cell(fingerprints: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links that connect all unsigned fingerprints of a cell that near ones lead to.

    Each fingerprint reached is compared once with those not reached yet: equal
    bytes by position are tallied, pairs with fewer than the guaranteed number
    are dropped, and the differing bits of the rest are counted.
    """
    rest, found = fingerprints, []
    while len(rest):
        reached, rest = [rest[0]], rest[1:]
        while reached and len(rest):
            one = reached.pop()
            differing = rest ^ one
            shared = (differing.view(np.uint8).reshape(-1, BYTES) == 0).sum(axis=1)
            near = (shared >= BYTES - max_bits) & (np.bitwise_count(differing) <= max_bits)
            if near.any():
                found += [(int(one), int(other)) for other in rest[near]]
                reached += list(rest[near])
                rest = rest[~near]
    return found


def fingerprint_links(fingerprints: DataFrame, max_bits: int = 3) -> DataFrame:
    """Links ``a``, ``b`` that connect what fingerprints within ``max_bits`` connect.

    Every distinct fingerprint is posted under its bytes at each set of
    positions.  Postings of one fingerprint are dropped.  Long ones, as large
    groups of near copies make, are cut into blocks and each pair of blocks is
    a cell of its own, so no task gets an unbounded list; and a cell returns at
    most one link for each of its members, not all pairs.
    """
    masks = F.array(*[F.lit(_mask(p)) for p in position_groups(max_bits)])
    distinct = fingerprints.select("fingerprint").distinct()
    postings = distinct.select("fingerprint", F.posexplode(masks).alias("positions", "mask")).select(
        "fingerprint", "positions", F.col("fingerprint").bitwiseAND(F.col("mask")).alias("bytes")
    )
    shared = postings.groupBy("positions", "bytes").agg(F.count(F.lit(1)).alias("members")).where("members > 1")
    blocks = F.ceil(F.col("members") / CELL_ROWS)
    own = F.pmod(F.xxhash64("fingerprint"), F.col("blocks"))
    cells = (
        postings.join(shared, ["positions", "bytes"])
        .withColumn("blocks", blocks)
        .withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1)))
        .groupBy("positions", "bytes", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))
        .agg(F.collect_list("fingerprint").alias("members"))
        .select("members")
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            links = set()
            for members in batch.column(0):
                links.update(links_in_cell(members.values.to_numpy().view(np.uint64), max_bits))
            ends = np.array(sorted(links), np.uint64).reshape(-1, 2).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(ends[:, 0]), pa.array(ends[:, 1])], ["a", "b"])

    return cells.mapInArrow(run, "a bigint, b bigint")


def near_copy_groups(
    df: DataFrame, text: str, keep: list[str], shingle_words: int = 3, max_bits: int = 3
) -> DataFrame:
    """The ``keep`` columns of every row, with ``fingerprint`` and its group's ``root``.

    Two rows are in one group if a chain of fingerprints leads from one to the
    other, each at most ``max_bits`` bits from the next; ``root`` is a
    fingerprint of the group.  Missing and empty texts share the fingerprint
    zero and are linked like any other.  An empty table gives an empty result.
    """
    printed = stored(add_fingerprints(df, text, keep, shingle_words))
    roots = connected_components(fingerprint_links(printed, max_bits))
    found = roots.select(F.col("node").alias("fingerprint"), F.col("root"))
    return printed.join(found, "fingerprint", "left").select(
        *keep, "fingerprint", F.coalesce("root", "fingerprint").alias("root")
    )


def keep_one_of_each(df: DataFrame, key: str = "doc_id", text: str = "text", **settings: int) -> DataFrame:
    """One row of every group of near copies: the one with the smallest key.

    Rows without a key come first.  All columns stay as they are.
    """
    own = free_name(df, "_key")
    keyed = df.withColumn(own, document_key(df, key, text))
    texts = keyed.select(F.col(key).alias("id"), F.col(text).alias("text"), F.col(own).alias("own"))
    groups = near_copy_groups(texts, "text", ["id", "own"], **settings)
    first = groups.groupBy("root").agg(F.min(F.struct("id", "own"))["own"].alias(own))
    return keyed.join(first, own, "left_semi").dropDuplicates([own]).select(*df.columns)
