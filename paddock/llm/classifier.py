"""Hashed word features and linear classifiers over them.

Features are computed where the rows are; a model is fitted on a bounded number
of rows, whose features (not texts) are all that the fit sees.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Longer texts are hashed piece by piece, so memory does not grow with them.
PIECE_BYTES = 1 << 20
BASE = 0x9E3779B97F4A7C15
with np.errstate(over="ignore"):
    POWERS = np.multiply.accumulate(np.full(PIECE_BYTES * 2, BASE, np.uint64))
    INVERSES = np.multiply.accumulate(np.full(PIECE_BYTES * 2, pow(BASE, -1, 1 << 64), np.uint64))

# Letters, digits and every byte of a non-ASCII character make up words.
IN_WORD = np.array([chr(b).isalnum() or b > 127 for b in range(256)])


def _pieces(text: bytes) -> Iterator[bytes]:
    """The text in pieces cut at white space (or after twice the usual size)."""
    at = 0
    while len(text) - at > PIECE_BYTES:
        cut = text.find(b" ", at + PIECE_BYTES, at + 2 * PIECE_BYTES - 2)
        end = cut if cut > 0 else at + 2 * PIECE_BYTES - 2
        yield text[at:end]
        at = end
    yield text[at:]


def word_hashes(text: bytes, in_word: np.ndarray = IN_WORD, starts_of: int = 0) -> np.ndarray:
    """64-bit hashes of the words of a text in order, or of their first bytes."""
    found = []
    for piece in _pieces(text):
        data = np.frombuffer(piece, np.uint8)
        inside = np.concatenate([[False], in_word[data], [False]])
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        starts, ends = edges[::2], edges[1::2]
        if starts_of:
            ends = np.minimum(ends, starts + starts_of)
        sums = np.concatenate([[np.uint64(0)], np.cumsum((data + np.uint64(1)) * POWERS[: len(data)], dtype=np.uint64)])
        hashes = (sums[ends] - sums[starts]) * INVERSES[starts]
        found.append((hashes ^ (hashes >> np.uint64(29))) * np.uint64(BASE))
    return np.concatenate(found) if found else np.zeros(0, np.uint64)


def features(text: str | None, bits: int = 20) -> np.ndarray:
    """Sorted distinct feature numbers of a text: its lower-cased words and their starts."""
    raw = (text or "").encode("utf-8", "surrogatepass").lower()
    words, starts = word_hashes(raw), word_hashes(raw, starts_of=6)
    both = np.concatenate([words, starts ^ np.uint64(BASE)])
    return np.unique(both >> np.uint64(64 - bits)).astype(np.int32)


@dataclass
class Rows:
    """Feature numbers of many rows, one after the other, and where each row starts."""

    numbers: np.ndarray
    starts: np.ndarray

    @staticmethod
    def of(rows: list[np.ndarray]) -> Rows:
        starts = np.concatenate([[0], np.cumsum([len(r) for r in rows])]).astype(np.int64)
        return Rows(np.concatenate([np.zeros(0, np.int32), *rows]), starts)

    @staticmethod
    def from_arrow(column: pa.ChunkedArray) -> Rows:
        """From a column of lists, without a Python object for each number."""
        lengths = pc.fill_null(pc.list_value_length(column), 0).to_numpy()
        numbers = pc.list_flatten(column).to_numpy().astype(np.int32)
        return Rows(numbers, np.concatenate([[0], np.cumsum(lengths)]).astype(np.int64))

    def __len__(self) -> int:
        return len(self.starts) - 1

    def only(self, known: np.ndarray) -> Rows:
        """The same rows without the features that are not known."""
        kept = known[self.numbers]
        before = np.concatenate([[0], np.cumsum(kept)])
        return Rows(self.numbers[kept], before[self.starts])

    def sums(self, weights: np.ndarray) -> np.ndarray:
        """Sum of the weights of each row's features."""
        totals = np.concatenate([[0.0], np.cumsum(weights[self.numbers], dtype=np.float64)])
        return totals[self.starts[1:]] - totals[self.starts[:-1]]

    def spread(self, values: np.ndarray, size: int) -> np.ndarray:
        """Sum, for each feature, of the values of the rows that have it."""
        return np.bincount(self.numbers, np.repeat(values, np.diff(self.starts)), size)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class LinearModel:
    """Adds the weights of a row's features; the sigmoid of the sum is its score."""

    weights: np.ndarray
    bias: float
    bits: int = 20

    def score(self, text: str | None) -> float:
        return float(sigmoid(self.bias + self.weights[features(text, self.bits)].sum(dtype=np.float64)))


def telling_features(rows: Rows, labels: np.ndarray, size: int, least_rows: int, deviations: float) -> np.ndarray:
    """Whether rows with a feature have labels too far from the average for chance."""
    count, share = np.bincount(rows.numbers, minlength=size), labels.mean()
    surplus = rows.spread(labels - share, size)
    return (count >= least_rows) & (np.abs(surplus) > deviations * np.sqrt(count * share * (1 - share)))


def fit(
    rows: Rows,
    labels: np.ndarray,
    pairs: tuple[Rows, Rows] | None = None,
    pair_penalty: float = 1.0,
    least_rows: int = 5,
    deviations: float = 4.0,
    decay: float = 1e-4,
    turns: int = 300,
    bits: int = 20,
) -> LinearModel:
    """Logistic regression for labels (or probabilities) between 0 and 1.

    Only features that tell labels apart take part: those in at least
    ``least_rows`` rows whose mean label is ``deviations`` standard errors off.
    ``pairs`` holds rows that ought to score alike; ``pair_penalty`` weighs the
    mean squared difference of their sums.  Without rows the score is 0.5.
    """
    size = 1 << bits
    if not len(rows):
        return LinearModel(np.zeros(size, np.float32), 0.0, bits)
    known = telling_features(rows, labels, size, least_rows, deviations)
    rows = rows.only(known)
    pairs = tuple(side.only(known) for side in pairs) if pairs is not None and len(pairs[0]) else None
    # From here on features are numbered without gaps.
    numbers = np.cumsum(known) - 1
    used = int(known.sum())
    for side in (rows, *(pairs or ())):
        side.numbers = numbers[side.numbers]
    weights, bias = np.zeros(used), float(np.log((labels.mean() + 1e-3) / (1 - labels.mean() + 1e-3)))
    squares, bias_square = np.full(used, 1e-12), 1e-12
    for _ in range(turns):
        off = (sigmoid(bias + rows.sums(weights)) - labels) / len(rows)
        slope = rows.spread(off, used) + decay * weights
        if pairs:
            apart = 2 * pair_penalty * (pairs[0].sums(weights) - pairs[1].sums(weights)) / len(pairs[0])
            slope += pairs[0].spread(apart, used) - pairs[1].spread(apart, used)
        squares += slope**2
        bias_square += off.sum() ** 2
        weights -= 0.3 * slope / np.sqrt(squares)
        bias -= 0.1 * off.sum() / bias_square**0.5
    full = np.zeros(size, np.float32)
    full[known] = weights
    return LinearModel(full, bias, bits)
