"""Remove every long string that occurs more than once in a corpus.

A byte goes if any string of 400 bytes over it also starts elsewhere.  Sorting
all starts of the corpus, as a plain suffix array does, would take a row a byte.
As in prefix-free parsing, texts are first cut into phrases at places that a
rolling hash picks, so equal strings are cut alike wherever they stand.

* The dictionary of phrases, each with the text that follows it as far as a
  string from its last start reaches, is grouped by hash.  Phrases that meet
  an equal one there are repeated from every start in them.
* Phrases whose surroundings differ, but not from the trigger on, lie at the edge
  of a repeated string.  Only for them are single starts grouped, one
  occurrence for each distinct phrase.
* Groups by 64-bit hash take the place of suffix arrays of the dictionary and the
  parse.  Only whether strings of 400 bytes are equal counts, not their order, and
  groups need no sorting of the whole corpus.

Highly repetitive text has few distinct phrases, so little is left to group.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from paddock.session import materialize

TRIGGER_BYTES = 12
BASE = 0x9E3779B97F4A7C15
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _powers_up_to(size: int) -> list[np.ndarray]:
    """Powers of the base and of its inverse, modulo 2^64."""
    if len(_powers[0]) < size:
        size = max(size, 1 << 18)
        for i, base in enumerate((BASE, pow(BASE, -1, 1 << 64))):
            _powers[i] = np.multiply.accumulate(np.full(size, base, np.uint64))
    return _powers


class RollingHash:
    """Hashes of any substrings of a text."""

    def __init__(self, data: bytes):
        powers, self.inverses = _powers_up_to(len(data) + 1)
        codes = np.frombuffer(data, np.uint8).astype(np.uint64) + np.uint64(0xD6E8FEB8)
        codes ^= codes * codes << np.uint64(17)
        self.sums = np.concatenate([[np.uint64(0)], np.cumsum(codes * powers[: len(data)], dtype=np.uint64)])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        value = (self.sums[ends] - self.sums[starts]) * self.inverses[starts]
        value = (value ^ (value >> np.uint64(32))) * np.uint64(BASE)
        return value ^ (value >> np.uint64(29))


def phrases(data: bytes, length: int, reach: int) -> dict[str, np.ndarray]:
    """Cut the starts of strings of ``length`` bytes into runs with one trigger.

    The trigger of a start is the place with the least rolling hash among the
    next ``reach`` (a power of two), the last one of equals.  Gives the first
    start and number of starts of each run, ``core``, a hash of what all strings
    from these starts share from the trigger on, and ``whole``, a hash of all
    that they cover.
    """
    count = len(data) - length + 1
    if count <= 0:
        nothing = np.zeros(0, np.int64)
        return {"first": nothing, "starts": nothing, "core": nothing, "whole": nothing}
    text = RollingHash(data)
    places = np.arange(count + reach - 1)
    least = text.of(places, places + TRIGGER_BYTES) >> np.uint64(32) << np.uint64(32)
    least |= np.uint64(0xFFFFFFFF) - places.astype(np.uint64)
    step = 1
    while step < reach:
        least = np.minimum(least[:-step], least[step:])
        step *= 2
    trigger = (np.uint64(0xFFFFFFFF) - (least & np.uint64(0xFFFFFFFF))).astype(np.int64)
    first = np.flatnonzero(np.diff(trigger, prepend=-1))
    starts = np.diff(first, append=count)
    trigger = trigger[first]
    whole = text.of(first, first + starts - 1 + length) + text.of(trigger, trigger + TRIGGER_BYTES) * (
        (trigger - first) * 1024 + starts
    ).astype(np.uint64)
    core = text.of(trigger, trigger + length - reach + 1)
    return {"first": first, "starts": starts, "core": core.view(np.int64), "whole": whole.view(np.int64)}


def covered_bytes(size: int, firsts: np.ndarray, counts: np.ndarray, length: int) -> np.ndarray:
    """Whether each byte lies in a string that begins in one of the runs of starts."""
    edges = np.zeros(size + 1, np.int32)
    np.add.at(edges, firsts, 1)
    np.add.at(edges, firsts + counts + length - 1, -1)
    return np.cumsum(edges[:-1]) > 0


def remove_repeated_strings(
    df: DataFrame, key: str = "doc_id", text: str = "text", length: int = 400, reach: int = 256
) -> DataFrame:
    """The key, the size in bytes, what was removed, and the bytes that are left.

    Adds ``n_bytes``, ``n_removed``, ``n_spans`` (removed runs), ``kept`` (binary,
    what is left, joined) and ``kept_sha256``.  Strings do not cross rows, a
    missing text is empty, and shorter texts stay whole.  Repeated rows remove
    each other like any other copies.
    """
    if reach & (reach - 1) or reach + TRIGGER_BYTES > length:
        raise ValueError("reach must be a power of two well below the length")
    data = F.coalesce(df[text], F.lit("")).cast("binary")
    docs = df.select(F.col(key).alias("_key"), data.alias("_data"), F.xxhash64(key, text).alias("_row"), F.octet_length(data).alias("_size"))
    at = ["_row", "_size"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number, value in enumerate(batch.column(0)):
                found = phrases(value.as_py(), length, reach)
                same = pa.array(np.full(len(found["first"]), number))
                rest = [column.take(same) for column in batch.columns[1:]]
                yield pa.RecordBatch.from_arrays([*rest, *map(pa.array, found.values())], [*at, *found])

    # Phrases are cut once and stored, a few bytes each.  Most have a core that
    # occurs nowhere else; only the others take part in what follows.  What is
    # counted by core or phrase is stored before it is joined back, so that Spark
    # can deal the occurrences of a very common one to several tasks.
    every = materialize(
        docs.select("_data", *at).mapInArrow(cut, "_row bigint, _size int, first bigint, starts bigint, core bigint, whole bigint"),
        "phrases",
    )
    cores = every.groupBy("core").agg(F.count(F.lit(1)).alias("times"), (F.min("whole") < F.max("whole")).alias("edge"))
    cores = materialize(cores.where("times > 1").select("core", "edge"), "shared-cores")
    runs = materialize(every.join(cores, "core"), "shared-phrases")
    place = F.struct(*at, "first", "starts")
    distinct = materialize(
        runs.groupBy("core", "whole", "edge").agg(F.count(F.lit(1)).alias("times"), F.min(place).alias("place")),
        "distinct-phrases",
    )
    repeated = distinct.where("times > 1").select("core", "whole")
    surely = runs.join(repeated, ["core", "whole"]).select(*at, "first", "starts")

    edges = distinct.where("edge").select("place.*", (F.col("times") == 1).alias("open"))
    asked = edges.groupBy(*at).agg(F.collect_list(F.struct("first", "starts", "open")).alias("_runs"))

    def single_starts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for data, row, size, wanted in zip(*(batch.column(i) for i in range(4))):
                text = RollingHash(data.as_py())
                first, count, undecided = (wanted.values.field(i).to_numpy(zero_copy_only=False) for i in range(3))
                begins = np.repeat(first - np.cumsum(count) + count, count) + np.arange(count.sum())
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(text.of(begins, begins + length).view(np.int64)),
                        pa.array(np.full(len(begins), row.as_py(), np.int64)),
                        pa.array(np.full(len(begins), size.as_py(), np.int32)),
                        pa.array(begins),
                        pa.array(np.repeat(undecided, count)),
                    ],
                    ["string", *at, "first", "open"],
                )

    # The key is taken along so that this join and the last one read the texts
    # from one shuffle.
    strings = docs.join(asked, at).select("_data", *at, "_runs", "_key").mapInArrow(
        single_starts, "string bigint, _row bigint, _size int, first bigint, open boolean"
    )
    # Counted where they are looked up, so that single starts are hashed and shuffled once.
    times = F.count(F.lit(1)).over(Window.partitionBy("string"))
    found = strings.withColumn("times", times).where("open and times > 1").select(*at, "first", F.lit(1).cast("bigint").alias("starts"))
    gone = surely.union(found).groupBy(*at).agg(F.collect_list(F.struct("first", "starts")).alias("_gone"))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, removed, spans, kept = [], [], [], []
            for data, runs in zip(batch.column(0), batch.column(1)):
                data = np.frombuffer(data.as_py(), np.uint8)
                covered = np.zeros(len(data), bool)
                if runs.is_valid:
                    firsts, counts = (runs.values.field(i).to_numpy() for i in range(2))
                    covered = covered_bytes(len(data), firsts, counts, length)
                sizes.append(len(data))
                removed.append(int(covered.sum()))
                spans.append(int((np.diff(covered.astype(np.int8), prepend=0) == 1).sum()))
                kept.append(data[~covered].tobytes())
            digests = [hashlib.sha256(k).hexdigest() for k in kept]
            longs = [pa.array(c, pa.int64()) for c in (sizes, removed, spans)]
            columns = [batch.column(2), *longs, pa.array(digests, pa.string()), pa.array(kept, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, schema.names)

    columns = "n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string, kept binary"
    schema = StructType([*df.select(key).schema, *StructType.fromDDL(columns)])
    return docs.join(gone, at, "left").select("_data", "_gone", F.col("_key").alias(key)).mapInArrow(remove, schema)
