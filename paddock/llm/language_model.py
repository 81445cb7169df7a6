"""Score documents by how well each word is predicted from both of its sides.

A small network sees the three words before and after a place and predicts the
word in it.  The sum of the logarithms of these probabilities over all words, the
masked pseudo-log-likelihood, is low for text unlike the corpus.

Words fall into classes, one for each of the most frequent and shared ones for
the rest.  The network predicts the class, and word counts over the whole corpus
give the probability of every word in its class.  Tasks hold the counts of the
most frequent words; those of all others stay in a table that is joined.  The network learns from every
place of every document, in turns: tasks train copies of it on their documents, and
the average of the copies, weighted by places seen, starts the next turn.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.llm.classifier import word_hashes
from paddock.llm.rows import add_from_text
from paddock.session import materialize, stored

OWN_CLASS, SHARED_CLASSES = 128, 64
CLASSES = OWN_CLASS + SHARED_CLASSES
REACH, HIDDEN = 3, 24
OFFSETS = [o for o in range(-REACH, REACH + 1) if o]
# The class after the last stands for places before and after the text.
# The last row of the output weights is the bias.
SHAPES = [(len(OFFSETS), CLASSES + 1, HIDDEN), (HIDDEN + 1, CLASSES)]
SIZES = [int(np.prod(s)) for s in SHAPES]
# Where the pairs of input weights of each class at each offset stand.
PAIRS = np.arange(SIZES[0] // 2).reshape(-1, HIDDEN // 2)


def words_of(text: str | None) -> np.ndarray:
    return word_hashes((text or "").encode("utf-8", "surrogatepass").lower())


@dataclass
class FrequentWords:
    """Frequent words by hash, and probabilities of words within their classes."""

    words: np.ndarray
    classes: np.ndarray
    log_shares: np.ndarray
    log_totals: np.ndarray

    def look_up(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Class of each word, the logarithm of its share of the class, and whether it is frequent.

        For any other word it is the share of a word that occurs once.
        """
        classes = (OWN_CLASS + words % np.uint64(SHARED_CLASSES)).astype(np.int64)
        shares, known = -self.log_totals[classes - OWN_CLASS], np.zeros(len(words), bool)
        if len(self.words):
            at = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
            known = self.words[at] == words
            classes = np.where(known, self.classes[at], classes)
            shares = np.where(known, self.log_shares[at], shares)
        return classes, shares, known


@dataclass
class Vocabulary:
    """What tasks need to know of frequent words, and ``word`` and ``times`` of all words."""

    frequent: FrequentWords
    counts: DataFrame


def count_words(df: DataFrame, text: str) -> DataFrame:
    """``word`` (a hash) and ``times`` over all rows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [words_of(t.as_py()) for t in batch.column(0)]
            words, times = np.unique(np.concatenate([np.zeros(0, np.uint64), *found]), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(times)], ["word", "times"])

    counted = df.select(text).mapInArrow(run, "word bigint, times bigint")
    return counted.groupBy("word").agg(F.sum("times").alias("times"))


def build_vocabulary(df: DataFrame, text: str = "text", most_words: int = 20_000) -> Vocabulary:
    """Count all words; the ``most_words`` most frequent are looked up without a join."""
    counts = stored(count_words(df, text))
    top = counts.orderBy(F.desc("times"), "word").limit(most_words)
    listed = top.toArrow().to_pydict()
    words, times = np.array(listed["word"], np.int64).view(np.uint64), np.array(listed["times"], float)
    group = (F.col("word").bitwiseAND(F.lit(SHARED_CLASSES - 1))).alias("group")
    per_class = counts.groupBy(group).agg(F.sum("times")).collect()
    shared = (OWN_CLASS + words % np.uint64(SHARED_CLASSES)).astype(np.int64)
    classes = np.where(np.arange(len(words)) < OWN_CLASS, np.arange(len(words)), shared)
    # One unseen word is added to each class.
    in_class = np.full(SHARED_CLASSES, 1.0)
    for number, total in per_class:
        in_class[number] += total
    own = np.arange(len(words)) < OWN_CLASS
    in_class -= np.bincount(shared[own] - OWN_CLASS, times[own], SHARED_CLASSES)
    log_shares = np.where(own, 0.0, np.log(times / in_class[shared - OWN_CLASS]))
    order = np.argsort(words)
    return Vocabulary(FrequentWords(words[order], classes[order], log_shares[order], np.log(in_class)), counts)


def contexts(classes: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Classes around each place, a column for each offset."""
    padded = np.concatenate([np.full(REACH, CLASSES), classes, np.full(REACH, CLASSES)])
    return padded.take(places[:, None] + (REACH + np.array(OFFSETS)))


class Network:
    """One hidden layer between the classes around a place and the class in it."""

    def __init__(self, weights: np.ndarray | None = None):
        if weights is None:
            weights = np.random.default_rng(0).normal(0, 0.1, sum(SIZES))
        self.weights = weights.astype(np.float32)
        parts = np.split(self.weights, np.cumsum(SIZES)[:-1])
        self.inputs, self.outputs = [p.reshape(s) for p, s in zip(parts, SHAPES)]
        self.squares = np.full(len(self.weights), 1e-6, np.float32)

    def scores(self, around: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Hidden values of the places and a one, and the scores of all classes, the highest zero.

        Scores have a column for each place: sums over classes then run along whole
        rows, which numpy does fastest.
        """
        hidden = np.ones((len(around), HIDDEN + 1), np.float32)
        np.tanh(sum(self.inputs[j].take(around[:, j], axis=0) for j in range(len(OFFSETS))), out=hidden[:, :-1])
        scores = self.outputs.T @ hidden.T
        scores -= scores.max(axis=0)
        return hidden, scores

    def log_chances(self, around: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Logarithms of the probabilities of the classes that are in the places."""
        _, scores = self.scores(around)
        own = scores[targets, np.arange(len(targets))]
        return own - np.log(np.exp(scores, out=scores).sum(axis=0))

    def learn(self, around: np.ndarray, targets: np.ndarray, speed: float = 0.05) -> None:
        """One step of gradient descent (Adagrad) on the cross-entropy."""
        hidden, off = self.scores(around)
        np.exp(off, out=off)
        total = off.sum(axis=0)
        off[targets, np.arange(len(targets))] -= total
        # Probabilities are these values by their total; the few hidden values are divided instead.
        share = (1 / (total * np.float32(len(targets))))[:, None]
        back = (off.T @ self.outputs[:-1].T) * (share * (1 - hidden[:, :-1] ** 2))
        # Every place adds to the weights of the classes around it: two at a time, as
        # the parts of a complex number, which numpy adds in one go.
        inputs = np.zeros(SIZES[0] // 2, np.complex64)
        pairs = PAIRS.take(around + np.arange(len(OFFSETS)) * (CLASSES + 1), axis=0).ravel()
        np.add.at(inputs, pairs, np.repeat(back.view(np.complex64), len(OFFSETS), axis=0).ravel())
        slope = np.concatenate([inputs.view(np.float32), (off @ (hidden * share)).T.ravel()])
        self.squares += slope**2
        self.weights -= speed * slope / np.sqrt(self.squares)


def places_of_turn(count: int, turn: int, masked: float) -> np.ndarray:
    """Every so many places of a text, others each turn until all have been taken."""
    step = max(1, round(1 / masked))
    return np.arange(turn % step, count, step)


def train(
    df: DataFrame, vocabulary: Vocabulary, text: str = "text", turns: int = 2, masked: float = 0.5, step_places: int = 512
) -> Network:
    """Train on ``masked`` of the places of every document, other places each turn.

    By default every place is learned from once.
    """
    context = df.sparkSession.sparkContext
    words, network = context.broadcast(vocabulary.frequent), Network()
    for turn in range(turns):
        start = context.broadcast(network.weights)

        def run(batches: Iterator[pa.RecordBatch], start=start, turn=turn) -> Iterator[pa.RecordBatch]:
            own, seen, waiting = Network(start.value.copy()), 0, []
            for batch in batches:
                for value in batch.column(0):
                    classes, *_ = words.value.look_up(words_of(value.as_py()))
                    places = places_of_turn(len(classes), turn, masked)
                    waiting.append((contexts(classes, places), classes[places]))
                    if sum(len(t) for _, t in waiting[-64:]) >= step_places or len(waiting) >= 64:
                        seen += _learn_all(own, waiting, step_places)
                        waiting = []
            seen += _learn_all(own, waiting, step_places)
            yield pa.RecordBatch.from_arrays([pa.array([own.weights]), pa.array([seen], pa.int64())], ["weights", "seen"])

        copies = df.select(text).mapInArrow(run, "weights array<float>, seen bigint").where("seen > 0")
        places = copies.select("seen", F.posexplode("weights").alias("at", "weight"))
        mean = (F.sum(F.col("weight") * F.col("seen")) / F.sum("seen")).alias("mean")
        averaged = places.groupBy("at").agg(mean).toArrow().to_pydict()
        weights = network.weights.copy()
        weights[np.array(averaged["at"], np.int64)] = averaged["mean"]
        network = Network(weights)
    return network


def _learn_all(network: Network, waiting: list, step_places: int) -> int:
    if not waiting:
        return 0
    around, targets = (np.concatenate(parts) for parts in zip(*waiting))
    for at in range(0, len(targets), step_places):
        network.learn(around[at : at + step_places], targets[at : at + step_places])
    return len(targets)


def log_likelihood(
    text: str | None, frequent: FrequentWords, network: Network, chunk: int = 4096
) -> tuple[int, float, np.ndarray, np.ndarray]:
    """Number of words and the sum of the logarithms of their probabilities.

    Words that are not frequent count as if they occurred once in the corpus;
    they and their numbers in the text follow.
    """
    words = words_of(text)
    classes, shares, known = frequent.look_up(words)
    total = float(shares.sum())
    for at in range(0, len(classes), chunk):
        places = np.arange(at, min(at + chunk, len(classes)))
        total += float(network.log_chances(contexts(classes, places), classes[places]).sum(dtype=np.float64))
    others, times = np.unique(words[~known], return_counts=True)
    return len(classes), total, others.view(np.int64), times.astype(np.int32)


def score_documents(
    df: DataFrame, vocabulary: Vocabulary, network: Network, text: str = "text", keep: list[str] | None = None
) -> DataFrame:
    """Add ``n_tokens``, ``log_likelihood`` and ``per_token``, its mean over the words.

    A text without words has the sum zero and no mean.
    """
    shared = df.sparkSession.sparkContext.broadcast((vocabulary.frequent, network.weights))

    def make():
        frequent, weights = shared.value
        own = Network(weights)
        return lambda value: log_likelihood(value, frequent, own)

    fields = "n_tokens bigint, log_likelihood double, _words array<bigint>, _times array<int>"
    scored = add_from_text(df, text, fields, make, keep).withColumn("_row", F.monotonically_increasing_id())
    # Stored, so that rows keep their numbers.
    scored = materialize(scored, "likelihoods")
    others = scored.select("_row", F.inline(F.arrays_zip(F.col("_words").alias("word"), F.col("_times").alias("here"))))
    missing = others.join(vocabulary.counts, "word").groupBy("_row").agg(F.sum(F.col("here") * F.log("times")).alias("_missing"))
    total = F.col("log_likelihood") + F.coalesce("_missing", F.lit(0.0))
    return (
        scored.join(missing, "_row", "left")
        .withColumn("log_likelihood", total)
        .withColumn("per_token", F.when(F.col("n_tokens") > 0, F.col("log_likelihood") / F.col("n_tokens")))
        .drop("_row", "_words", "_times", "_missing")
    )
