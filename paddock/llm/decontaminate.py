"""Find passages of test items in training documents.

The items form a BM25 index.  Every passage of every document is a query to it
and gets all items that score above a threshold, not a fixed number of them.
As in block-max WAND, the index knows the largest score of each term in every
block of items; a block whose largest scores cannot add up to the threshold is
skipped.  What is found is settled by the word runs that passage and item share,
for the item's question and for its answer.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import reduce
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.llm.classifier import word_hashes
from paddock.llm.rows import filter_by_text

BLOCK_ITEMS = 8
SHINGLE_WORDS = 5
STEP = np.uint64(0x9FB21C651E98DF25)


def split_item(text: str) -> tuple[str, str]:
    """Question and answer: the last sentence answers, a lone one is both."""
    parts = re.split(r"(?<=[.!?])\s+", text.strip())
    return (" ".join(parts[:-1]), parts[-1]) if len(parts) > 1 else (text, text)


def hashed_words(text: str | None) -> np.ndarray:
    return word_hashes((text or "").encode("utf-8", "surrogatepass").lower())


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` words; none if there are fewer."""
    if len(words) < size:
        return words[:0]
    runs = np.zeros(len(words) - size + 1, np.uint64)
    for i in range(size):
        runs = runs * STEP + words[i : len(words) - size + 1 + i]
    return runs


def overlap(part: np.ndarray, passage: np.ndarray) -> float:
    """Share of a part's runs of five words in a passage; a shorter part is one run."""
    size = min(SHINGLE_WORDS, len(part))
    return float(np.isin(shingles(part, size), shingles(passage, size)).mean()) if size else 1.0


class ItemIndex:
    """Inverted index of a bounded number of items, scores relative to a perfect match."""

    def __init__(self, ids: list[int | None], texts: list[str], k1: float = 1.2, b: float = 0.75):
        kept = [(len(w), i, t, w) for i, t in zip(ids, texts) if len(w := hashed_words(t))]
        kept.sort(key=lambda item: (item[0], item[1] is None, item[1] or 0, item[2]))
        self.ids = [i for _, i, _, _ in kept]
        self.parts = [[hashed_words(p) for p in split_item(t)] for _, _, t, _ in kept]
        lengths = np.array([n for n, *_ in kept], float)
        # A whole item fits into one of the half-overlapping passages.
        self.stride = int(lengths.max()) if kept else 1
        words = [w for *_, w in kept]
        self.terms = np.unique(np.concatenate([np.zeros(0, np.uint64), *words]))
        impacts = np.zeros((len(self.terms), len(kept)), np.float32)
        for column, item in enumerate(words):
            term, times = np.unique(np.searchsorted(self.terms, item), return_counts=True)
            impacts[term, column] = times * (k1 + 1) / (times + k1 * (1 - b + b * len(item) / lengths.mean()))
        found_in = (impacts > 0).sum(axis=1)
        impacts *= np.log(1 + (len(kept) - found_in + 0.5) / (found_in + 0.5))[:, None]
        self.impacts = impacts / np.maximum(impacts.sum(axis=0), 1e-9)
        starts = np.arange(0, len(kept), BLOCK_ITEMS)
        self.block_most = np.maximum.reduceat(self.impacts, starts, axis=1) if kept else impacts

    def matches(self, text: str | None, least_score: float, least_overlap: float) -> dict[int | None, tuple]:
        """Item id: best score, question overlap and answer overlap over the text's passages."""
        words, found = hashed_words(text), {}
        if not len(words) or not self.ids:
            return found
        at = np.minimum(np.searchsorted(self.terms, words), len(self.terms) - 1)
        known = np.flatnonzero(self.terms[at] == words)
        # Each word stands in two passages; a passage counts a term once.
        first = known // self.stride
        entries = np.unique(np.concatenate([first, first - 1]) * len(self.terms) + np.tile(at[known], 2))
        passages, terms = np.divmod(entries, len(self.terms))
        starts = np.flatnonzero(np.diff(passages, prepend=-2))
        if not len(starts):
            return found
        most = np.add.reduceat(self.block_most[terms], starts, axis=0)
        ends = np.append(starts[1:], len(terms))
        for row in np.flatnonzero((most >= least_score).any(axis=1)):
            own = terms[starts[row] : ends[row]]
            start = int(passages[starts[row]]) * self.stride
            passage = words[max(start, 0) : start + 2 * self.stride]
            for block in np.flatnonzero(most[row] >= least_score):
                items = slice(block * BLOCK_ITEMS, (block + 1) * BLOCK_ITEMS)
                scores = self.impacts[own, items].sum(axis=0)
                for item in np.flatnonzero(scores >= least_score):
                    number = block * BLOCK_ITEMS + item
                    shares = [overlap(p, passage) for p in self.parts[number]]
                    if min(shares) >= least_overlap:
                        result = (float(scores[item]), *shares)
                        found[self.ids[number]] = max(found.get(self.ids[number], result), result)
        return found


def find_leaks(
    docs: DataFrame,
    items: DataFrame,
    keep: list[str],
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    least_score: float = 0.6,
    least_overlap: float = 0.8,
    index_items: int = 1000,
) -> DataFrame:
    """The ``keep`` columns of rows that hold a test item, a row for each item in them.

    Adds ``item_id``, ``score`` (BM25, 1 for all of the item's words) and
    ``question_overlap`` and ``answer_overlap``, the shares of the runs of five
    words found.  Items are taken in blocks of ``index_items``, each an index
    that is sent to all tasks, so any number of items can be looked for.
    Answers of fewer than five words count as one run.  Texts and items without
    words match nothing; items without an id share
    a null ``item_id``.
    """
    schema = docs.select(
        *keep,
        F.lit(None).cast("bigint").alias("item_id"),
        *[F.lit(0.0).alias(c) for c in ("score", "question_overlap", "answer_overlap")],
    ).schema
    parts = [
        _leaks_of(docs, index, keep, text, least_score, least_overlap, schema)
        for index in item_indexes(items, item_id, item_text, index_items)
    ]
    return reduce(DataFrame.union, parts)


def remove_leaks(
    docs: DataFrame,
    items: DataFrame,
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    least_score: float = 0.6,
    least_overlap: float = 0.8,
    index_items: int = 1000,
) -> DataFrame:
    """The rows without any test item, found as by ``find_leaks``, with all their columns."""
    for index in item_indexes(items, item_id, item_text, index_items):
        shared = docs.sparkSession.sparkContext.broadcast(index)
        clean = lambda t, shared=shared: not shared.value.matches(t, least_score, least_overlap)
        docs = filter_by_text(docs, text, lambda clean=clean: clean)
    return docs


def item_indexes(items: DataFrame, item_id: str, item_text: str, index_items: int) -> Iterator[ItemIndex]:
    """Indexes of at most ``index_items`` items each; one without items if there are none."""
    listed = items.select(F.col(item_id).cast("bigint"), F.coalesce(item_text, F.lit("")))
    rows = listed.toLocalIterator()
    block = list(islice(rows, index_items))
    while True:
        yield ItemIndex([r[0] for r in block], [r[1] for r in block])
        block = list(islice(rows, index_items))
        if not block:
            return


def _leaks_of(docs, index, keep, text, least_score, least_overlap, schema) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(index)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, found = [], []
            for number, value in enumerate(batch.column(0)):
                for item, result in shared.value.matches(value.as_py(), least_score, least_overlap).items():
                    rows.append(number)
                    found.append((item, *result))
            kept = batch.take(pa.array(rows, pa.int64())).columns[1:]
            columns = list(zip(*found)) or [[]] * 4
            numbers = [pa.array(columns[0], pa.int64()), *[pa.array(c, pa.float64()) for c in columns[1:]]]
            yield pa.RecordBatch.from_arrays([*kept, *numbers], schema.names)

    return docs.select(F.col(text).alias("_text"), *keep).mapInArrow(run, schema)
