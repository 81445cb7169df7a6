"""Toxicity scores that do not depend on which group of people a text names.

A linear classifier over hashed words is fitted to labelled texts.  Texts that
name a group are also taken with the name of another group in its place, and
the fit is penalised for scoring the two differently.  A neutral mention of a
group that insults often go with then no longer raises the score.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.llm.classifier import LinearModel, Rows, features, fit
from paddock.llm.rows import add_from_text, bounded_sample

# Names of groups of people; any word of a line can stand in for another of it.
IDENTITY_TERMS = [
    ["women", "men"],
    ["woman", "man"],
    ["black", "white", "asian", "latino", "african", "european"],
    ["christians", "muslims", "jews", "hindus", "buddhists", "atheists"],
    ["christian", "muslim", "jewish", "hindu", "buddhist", "atheist"],
    ["gay", "lesbian", "bisexual", "straight"],
    ["transgender", "cisgender"],
    ["immigrants", "refugees", "citizens"],
    ["disabled", "elderly", "young"],
]


def swap_identities(text: str, groups: list[list[str]] | None = None) -> str:
    """The text with every identity term replaced by the next one of its group."""
    groups = IDENTITY_TERMS if groups is None else groups
    following = {a: b for g in groups for a, b in zip(g, g[1:] + g[:1])}
    names = re.compile(r"\b(" + "|".join(map(re.escape, following)) + r")\b", re.IGNORECASE)
    return names.sub(lambda m: following[m[0].lower()], text)


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    text: str = "text",
    label: str = "toxic",
    key: str = "doc_id",
    most_rows: int = 20_000,
    pair_penalty: float = 1.0,
    groups: list[list[str]] | None = None,
) -> LinearModel:
    """Fit a classifier to texts and their labels (1: toxic), joined on the key.

    ``most_rows`` bounds the labels that the fit sees; only hashed features of
    their texts reach the driver.  Missing labels are left out.
    """

    def make():
        def both(value: str | None) -> tuple:
            swapped = swap_identities(value or "", groups)
            return features(value), None if swapped == (value or "") else features(swapped)

        return both

    chosen = bounded_sample(labels.where(F.col(label).isNotNull()).select(key, label), key, most_rows)
    rows = docs.select(key, text).join(F.broadcast(chosen), key)
    # A key may have any number of rows, hence the limit.
    found = add_from_text(rows, text, "own array<int>, swapped array<int>", make, keep=[label]).limit(most_rows).toArrow()
    named = found.filter(found["swapped"].is_valid())
    alike = (Rows.from_arrow(named["own"]), Rows.from_arrow(named["swapped"]))
    return fit(Rows.from_arrow(found["own"]), found[label].to_numpy().astype(float), alike, pair_penalty)


def score_toxicity(df: DataFrame, model: LinearModel, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add ``score``, 0 to 1, from the whole text; missing and empty texts get one too."""
    shared = df.sparkSession.sparkContext.broadcast(model)
    return add_from_text(df, text, "score double", lambda: lambda value: (shared.value.score(value),), keep)
