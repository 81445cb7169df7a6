"""Remove runs of sentences that occur elsewhere in the corpus.

A window of several sentences slides over every document.  Windows with equal
text are joined over the whole corpus, the first of them stays, and sentences
under any later one are removed.
"""

from __future__ import annotations

import re

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.llm.rows import add_from_text
from paddock.session import stored

SENTENCE_END = re.compile(r"[.!?]+\s+|\s*\n\s*")
STEP = np.uint64(0x9FB21C651E98DF25)


def sentences(text: str | None) -> list[str]:
    """The text cut after each sentence and line; joined, the parts are the text."""
    text = text or ""
    ends = [m.end() for m in SENTENCE_END.finditer(text)]
    return [part for a, b in zip([0, *ends], [*ends, len(text)]) if (part := text[a:b])]


def word_count(words: list[str]) -> int:
    """Number of words; where few spaces part them, every ten characters count as one."""
    return max(len(words), sum(map(len, words)) // 10)


def window_places(sizes: list[int], run: int, least_words: int, long_words: int) -> tuple[np.ndarray, np.ndarray]:
    """First sentence of each window and the one after its last, for sentences of these sizes."""
    total, count = np.cumsum([0, *sizes]), len(sizes)
    places = np.arange(count + 1)
    # The shortest windows from each sentence on and up to each: together they
    # cover every sentence of a passage that is large enough for a window.
    ends = np.maximum(places + run, np.searchsorted(total, total + least_words))
    starts = np.minimum(places - run, np.searchsorted(total, total - least_words, side="right") - 1)
    found = [(places[ends <= count], ends[ends <= count]), (starts[starts >= 0], places[starts >= 0])]
    for length in range(1, min(run, count + 1)):
        long = np.flatnonzero(total[length:] - total[:-length] >= long_words)
        found.append((long, long + length))
    starts, ends = (np.concatenate(parts) for parts in zip(*found))
    return np.divmod(np.unique(starts * (count + 1) + ends), count + 1)


def windows_of(text: str | None, run: int, least_words: int, long_words: int) -> tuple[np.ndarray, ...]:
    """First sentence, number of sentences and hash of each window of a text."""
    words = [part.split() for part in sentences(text)]
    hashes = np.array([xxhash.xxh64_intdigest(" ".join(w).encode("utf-8", "surrogatepass")) for w in words], np.uint64)
    starts, ends = window_places([word_count(w) for w in words], run, least_words, long_words)
    lengths = ends - starts
    windows = np.zeros(len(starts), np.uint64)
    for i in range(lengths.max(initial=0)):
        longer = np.flatnonzero(lengths > i)
        windows[longer] = windows[longer] * STEP + hashes[starts[longer] + i]
    return starts.astype(np.int32), lengths.astype(np.int32), windows.view(np.int64)


def remove_repeated_spans(
    df: DataFrame, key: str = "doc_id", text: str = "text", run: int = 3, least_words: int = 15, long_words: int = 15
) -> DataFrame:
    """The key, the text that is left, and how many of the sentences went.

    ``run`` sentences make a window, or as many more as it takes to reach
    ``least_words`` words, since shorter windows are too common to tell anything.
    Fewer sentences make one too if they have ``long_words`` words, so that a passage
    that begins and ends inside a sentence is known by the whole ones in it.  The first window is
    that of the smallest key, and within a document the earliest.  Rows equal in
    key and text count as one document.  Missing texts come back empty.

    Windows are counted before anything else, so that only text that repeats goes on.
    A passage in a third of all documents is one entry when they are counted, and
    which of its places is the first is told by a join on documents, not on the passage.
    """
    docs = df.select(F.col(key), F.coalesce(text, F.lit("")).alias("text")).withColumn("_row", F.hash(key, "text"))
    make = lambda: lambda value: windows_of(value, run, least_words, long_words)
    fields = "at array<int>, length array<int>, window array<bigint>"
    windows = add_from_text(docs, "text", fields, make, keep=[key, "_row"]).select(
        F.col(key).alias("_key"), "_row", F.inline(F.arrays_zip("at", "length", "window"))
    )
    # Stored, so that adaptive execution can split the join at a window with very many copies.
    repeated = stored(windows.groupBy("window").count().where("count > 1").select("window"))
    shared = stored(windows.join(repeated, "window", "left_semi").select("_key", "_row", "at", "length", "window"))
    first = shared.groupBy("window").agg(F.min(F.struct("_key", "_row", "at")).alias("place"))
    places = first.select(F.col("window").alias("same"), "place")
    is_first = (F.col("window") == F.col("same")) & F.struct("_key", "_row", "at").eqNullSafe(F.col("place"))
    later = shared.join(places, is_first, "left_anti")
    covered = later.groupBy("_key", "_row").agg(F.collect_set(F.struct("at", "length")).alias("windows"))

    @F.udf("text string, sentences int, removed int", useArrow=True)
    def cut(value: str, windows: list | None):
        parts = sentences(value)
        gone = {at + i for at, length in (() if windows is None else windows) for i in range(length)}
        return "".join(p for i, p in enumerate(parts) if i not in gone), len(parts), len(gone)

    same = (docs["_row"] == covered["_row"]) & docs[key].eqNullSafe(covered["_key"])
    joined = docs.join(covered, same, "left").select(docs[key], cut("text", "windows").alias("_cut"))
    return joined.select(
        key,
        F.col("_cut.sentences").alias("n_sentences"),
        F.col("_cut.removed").alias("n_removed"),
        F.col("_cut.text").alias("text"),
    )
