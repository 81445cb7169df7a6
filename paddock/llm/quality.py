"""Text quality learned without labels.

Several rules of thumb each call a document good or bad, or have no opinion.
Expectation-maximisation over how often they agree, on all documents, estimates
how far each can be trusted and how likely each document is good.  A linear
scorer over hashed features of the layout is then fitted to these estimates; it
also judges documents on which the rules have no opinion.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.llm.classifier import LinearModel, Rows, fit, sigmoid, word_hashes
from paddock.llm.rows import add_from_text, bounded_sample, filter_by_text

IN_TOKEN = np.array([b > 32 for b in range(256)])
# Letters and digits count by kind, other characters as themselves.
KINDS = bytes(
    97 if b > 127 or chr(b).islower() else 65 if chr(b).isupper() else 48 if chr(b).isdigit() else b
    for b in range(256)
)
FEATURE_BITS = 16


def measure(text: str | None) -> dict[str, float]:
    """Shares, 0 to 1, that tell prose from junk; zero for a text without words."""
    raw = (text or "").encode("utf-8", "surrogatepass")
    words = raw.split()
    count = max(len(words), 1)
    hashes = word_hashes(raw, IN_TOKEN)
    lines = [line for line in raw.split(b"\n") if line.strip()]
    letters = raw.translate(KINDS)
    upper, lower = letters.count(b"A"), letters.count(b"a")
    last = Counter(w[-1:] for w in map(bytes, letters.split()))
    return {
        "odd_endings": sum(n for end, n in last.items() if end not in (b"a", b"A", b"0", b".", b",", b"?", b";", b":", b")", b'"', b"'")) / count,
        "lone_symbols": sum(len(w) == 1 and not (w.isalnum() or w > b"\x7f") for w in words) / count,
        "capitals": upper / max(upper + lower, 1),
        "repeated_words": float(np.mean(hashes[1:] == hashes[:-1])) if len(hashes) > 1 else 0.0,
        "new_words": len(np.unique(hashes)) / count,
        "new_lines": len(set(lines)) / max(len(lines), 1),
        "sentence_ends": sum(last[e] for e in (b".", b",", b"?")) / count,
        "letters": (upper + lower) / max(len(raw), 1),
        "short": 1 / count,
    }


# Each rule: what it looks at, then up to where it says bad and from where good,
# or the other way round when the first number is the larger.
RULES = [
    ("odd_endings", 0.2, 0.03),
    ("lone_symbols", 0.1, 0.02),
    ("capitals", 0.5, 0.2),
    ("repeated_words", 0.2, 0.05),
    ("new_words", 0.1, 0.4),
    ("new_lines", 0.5, 0.8),
    ("sentence_ends", 0.005, 0.04),
    ("letters", 0.5, 0.7),
]


def votes(measures: dict[str, float]) -> str:
    """One character for each rule: 1 good, 0 bad, - no opinion."""

    def vote(name: str, bad: float, good: float) -> str:
        value = measures[name]
        sign = 1 if good > bad else -1
        return "0" if sign * value <= sign * bad else "1" if sign * value >= sign * good else "-"

    return "".join(vote(*rule) for rule in RULES)


def layout_features(measures: dict[str, float]) -> np.ndarray:
    """Hashed numbers of the measures, each by the step it falls into."""
    names = " ".join(f"{name}{int(value * 20)}" for name, value in measures.items())
    return np.unique(word_hashes(names.encode(), IN_TOKEN) >> np.uint64(64 - FEATURE_BITS)).astype(np.int32)


def posteriors(patterns: dict[str, int], turns: int = 100) -> dict[str, float]:
    """Probability that documents with each pattern of votes are good.

    The estimate starts from the share of good votes, assumes that rules err
    independently, and learns for every rule how often it says what about good
    and about bad documents.
    """
    if not patterns:
        return {}
    keys, counts = list(patterns), np.array(list(patterns.values()), float)
    said = np.array([[[v == s for s in "01-"] for v in key] for key in keys], float)
    good_votes, bad_votes = said[:, :, 1].sum(axis=1), said[:, :, 0].sum(axis=1)
    good = (good_votes + 1) / (good_votes + 3 * bad_votes + 2)
    for _ in range(turns):
        sides = []
        for weight in (counts * good, counts * (1 - good)):
            rates = (np.einsum("p,prs->rs", weight, said) + 1) / (weight.sum() + 3)
            sides.append(np.log(weight.sum() + 1) + np.einsum("prs,rs->p", said, np.log(rates)))
        good = 1 / (1 + np.exp(np.clip(sides[1] - sides[0], -30, 30)))
    return dict(zip(keys, good.tolist()))


def fit_quality(df: DataFrame, text: str = "text", key: str = "doc_id", most_rows: int = 20_000) -> LinearModel:
    """Fit the scorer.

    Votes are counted over all rows; there are at most 3 to the number of rules
    patterns.  ``most_rows`` bounds the rows whose estimates the scorer is
    fitted to.  An empty table gives a scorer that answers 0.5.
    """
    voted = add_from_text(df, text, "votes string", lambda: lambda t: (votes(measure(t)),), keep=[])
    patterns = {r["votes"]: r["count"] for r in voted.groupBy("votes").count().collect()}
    good = posteriors(patterns)

    def make():
        def both(value: str | None) -> tuple:
            measures = measure(value)
            return votes(measures), layout_features(measures)

        return both

    rows = bounded_sample(df.select(key), key, most_rows).distinct()
    chosen = df.select(key, text).join(F.broadcast(rows), key, "left_semi")
    # A key may have any number of rows, hence the limit.
    sampled = add_from_text(chosen, text, "votes string, features array<int>", make, keep=[])
    found = sampled.limit(most_rows).toArrow().to_pydict()
    labels = np.array([good[v] for v in found["votes"]])
    return fit(Rows.of([np.array(f, np.int32) for f in found["features"]]), labels, bits=FEATURE_BITS)


def quality_of(model: LinearModel, text: str | None) -> float:
    """Score of one text, 0 to 1, higher for better text."""
    total = model.bias + model.weights[layout_features(measure(text))].sum(dtype=np.float64)
    return float(sigmoid(total))


def score_quality(df: DataFrame, model: LinearModel, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add ``score``; missing texts count as empty."""
    return add_from_text(df, text, "score double", lambda: lambda t: (quality_of(model, t),), keep)


def keep_good(df: DataFrame, model: LinearModel, text: str = "text", least_score: float = 0.5) -> DataFrame:
    """The rows whose text scores ``least_score`` or more."""
    return filter_by_text(df, text, lambda: lambda t: quality_of(model, t) >= least_score)
