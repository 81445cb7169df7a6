"""How often to show each document so that domains get their target weights.

A classifier fitted to labelled rows gives every document a probability for
each domain, so a mixed document counts towards several.  Rates are then fitted
by projected-gradient least squares: the expected tokens of every domain, summed
over all documents, are brought to their targets with rates of zero or more.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paddock.llm.classifier import LinearModel, Rows, features, fit, sigmoid
from paddock.llm.rows import add_from_text, bounded_sample, free_name
from paddock.session import stored

# Share of training tokens that each language is to have.
LANGUAGE_TARGETS = {"en": 0.5, "de": 0.2, "fr": 0.2, "es": 0.1}


def fit_domains(
    labelled: DataFrame, domains: list[str], text: str, label: str, key: str, most_rows: int = 4_000
) -> list[LinearModel]:
    """One linear classifier a domain, from at most ``most_rows`` labelled rows."""
    known = labelled.where(F.col(label).isin(domains)).select(key, text, label)
    chosen = bounded_sample(known.select(key), key, most_rows).distinct()
    rows = known.join(F.broadcast(chosen), key, "left_semi")
    make = lambda: lambda value: (features(value),)
    # A key may have any number of rows, hence the limit.
    found = add_from_text(rows, text, "features array<int>", make, keep=[label]).limit(most_rows).toArrow().to_pydict()
    numbers = [np.array(f, np.int32) for f in found["features"]]
    named = np.array(found[label], object)
    return [fit(Rows.of(numbers), (named == d).astype(float), turns=60) for d in domains]


def add_memberships(
    df: DataFrame,
    models: list[LinearModel],
    text: str,
    keep: list[str] | None = None,
    names: tuple[str, str] = ("tokens", "domains"),
) -> DataFrame:
    """Add the number of words and an array with a probability for each domain."""
    shared = df.sparkSession.sparkContext.broadcast(models)

    def make():
        weights = np.stack([m.weights for m in shared.value], axis=1)
        biases, bits = np.array([m.bias for m in shared.value]), shared.value[0].bits

        def member(value: str | None) -> tuple:
            sums = biases + weights[features(value, bits)].sum(axis=0, dtype=np.float64)
            parts = sigmoid(sums)
            return len((value or "").split()), parts / parts.sum()

        return member

    return add_from_text(df, text, f"{names[0]} bigint, {names[1]} array<double>", make, keep)


def rate(domains: Column, steps: list[list[float]]) -> Column:
    """How often to show a row on average, from its domains and the steps of ``fit_rates``."""
    found = F.lit(1.0)
    for step in steps:
        against = sum((domains[k] * F.lit(float(s)) for k, s in enumerate(step)), F.lit(0.0))
        found = F.greatest(F.lit(0.0), found - against)
    return found


def fit_rates(
    members: DataFrame,
    targets: list[float],
    total_tokens: float | None = None,
    tolerance: float = 1e-3,
    turns: int = 40,
) -> list[list[float]]:
    """Fit the rates of all rows; ``rate`` gives them from the steps returned.

    Minimises the squared differences between the expected tokens of each
    domain and its target, each relative to the tokens that the domain has.
    Every turn sums one number a domain over all rows and moves each row's rate
    against its gradient, then up to zero if it fell below.  ``total_tokens`` is
    by default the least with which no domain need be shown less than once.
    A domain without tokens is left out, and the others share its target.
    """
    members = stored(members.select("tokens", "domains"))

    def tokens(steps: list[list[float]]) -> np.ndarray:
        shown = rate(F.col("domains"), steps) * F.col("tokens")
        sums = [F.sum(shown * F.col("domains")[k]) for k in range(len(targets))]
        return np.array([value or 0.0 for value in members.agg(*sums).first()])

    natural, steps = tokens([]), []
    wanted = np.where(natural > 0, targets, 0.0)
    if not wanted.sum():
        return steps
    wanted = wanted / wanted.sum()
    if total_tokens is None:
        total_tokens = max(natural[wanted > 0] / wanted[wanted > 0])
    while len(steps) < turns:
        over = (tokens(steps) - wanted * total_tokens) / np.where(natural > 0, natural, 1.0)
        if np.abs(over).max() < tolerance:
            break
        steps.append(over.tolist())
    return steps


def repeat_rows(df: DataFrame, times: Column, key: str, least: int = 0) -> DataFrame:
    """Show each row that many times on average, ``least`` times at least.

    A hash of the key decides whether a fraction counts as one more.
    """
    chance = F.pmod(F.xxhash64(F.col(key), F.lit("times")), F.lit(1 << 30)) / F.lit(float(1 << 30))
    whole = F.greatest(F.lit(least), F.floor(times + chance)).cast("int")
    time = free_name(df, "_time")
    return df.withColumn(time, F.explode(F.when(whole > 0, F.sequence(F.lit(1), whole)))).drop(time)
