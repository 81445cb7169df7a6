"""How the filters of a corpus interact, for every order in which they may run.

A document that fails several filters is removed by the first of them, so what a
filter seems to remove depends on its place.  Documents are counted once by the set
of filters that they fail; those few counts give every order.

One of the filters drops repeated texts.  Finding them would mean shuffling every
text, so a sketch comes first: a counting Bloom filter of all texts, merged from the
counts of each task.  A text with a cell that no other text has is unique for
certain.  Only the others are shuffled, whole, to find the first document of each.
"""

from __future__ import annotations

from itertools import permutations
from math import factorial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paddock.session import stored

FILTERS = "ABCDE"
WORD = r"[^\x20\x09-\x0D]+"
# A cell is a bit of the 32,768 that Spark's bitmap functions put in one bitmap.  All
# cells of a text lie in the same bitmap, with about 2,000 others at full load, where
# one unique text in 400 is not cleared.
CELLS_PER_TEXT = 4
CELL_BITS = 15
TEXTS_PER_BITMAP = 2048


def failed_filters(text: Column) -> Column:
    """The letters of the filters that a text fails on its own.

    A: fewer than 100 words; B: fewer than 80% of the words are different; C: more
    than 10% of the characters are capitals A to Z; D: one of ``#$%&*|`` occurs.
    """
    words = F.regexp_extract_all(text, F.lit(WORD), F.lit(0))
    fails = {
        "A": F.size(words) < 100,
        "B": F.size(F.array_distinct(words)) * 100 < F.size(words) * 80,
        "C": F.regexp_count(text, F.lit("[A-Z]")) * 100 > F.char_length(text) * 10,
        "D": text.rlike(r"[#$%&*|]"),
    }
    return F.concat(*[F.when(failed, letter).otherwise("") for letter, failed in fails.items()])


# Positions of a text's cells in its bitmap, from 60 bits of a hash.
CELLS = [f"(shiftrightunsigned(places, {CELL_BITS * i}) & {(1 << CELL_BITS) - 1})" for i in range(CELLS_PER_TEXT)]


def _hashes(text: Column, bitmaps: int) -> list[Column]:
    return [F.pmod(F.xxhash64(text), F.lit(bitmaps)).alias("bitmap"), F.xxhash64(text, F.lit(1)).alias("places")]


def repeated_cells(hashed: DataFrame) -> DataFrame:
    """The merged sketch: for each bitmap, the cells that were counted twice or more."""
    cells = hashed.select("bitmap", F.expr(f"explode(array_distinct(array({', '.join(CELLS)})))").alias("cell"))
    counts = cells.groupBy("bitmap", "cell").count().where("count > 1")
    return counts.groupBy("bitmap").agg(F.bitmap_construct_agg("cell").alias("cells"))


def _may_repeat(hashed: DataFrame, sketch: DataFrame) -> DataFrame:
    """Rows whose text may occur elsewhere; all cells of a repeated text count twice."""

    joined = hashed.join(F.broadcast(sketch), "bitmap")
    for cell in CELLS:
        byte = f"cast(conv(hex(substring(cells, cast({cell} div 8 AS int) + 1, 1)), 16, 10) AS int)"
        joined = joined.where(f"shiftright({byte}, cast({cell} % 8 AS int)) & 1 = 1")
    return joined.drop("cells")


def count_failures(
    docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", part: str = "lang", most_bitmaps: int = 16384
) -> DataFrame:
    """Number of documents by part, set of filters failed, and labels.

    A document fails filter E if a smaller key has the same text.  Rows with the same
    key and text are one document's, so neither repeats the other; one without a key
    repeats nothing.  Missing texts are empty ones, and missing parts have the empty name.

    The sketch has 4 kB for every 2,048 documents and goes to every task, with
    ``most_bitmaps`` of these at most.  Beyond that it clears fewer texts and more of
    them are shuffled; the result is the same.
    """
    bitmaps = max(1, min(most_bitmaps, -(-docs.count() // TEXTS_PER_BITMAP)))
    texts = docs.select(F.col(key).alias("key"), F.coalesce(part, F.lit("")).alias("part"), F.coalesce(text, F.lit("")).alias("text"))
    hashed = stored(texts.select("key", "part", failed_filters(F.col("text")).alias("fails"), *_hashes(F.col("text"), bitmaps)))
    sketch = stored(repeated_cells(hashed))
    candidates = _may_repeat(texts.select("key", "text", *_hashes(F.col("text"), bitmaps)), sketch)
    first = candidates.groupBy("text").agg(F.min("key").alias("key")).select("key", *_hashes(F.col("text"), bitmaps))
    same = ["key", "bitmap", "places"]
    later = stored(_may_repeat(hashed, sketch).where("key IS NOT NULL").join(first, same, "left_anti").select("key", "part", "fails"))
    # Everything counts as a first text; later ones then move to the set with E.
    counted = (
        hashed.select("key", "part", "fails", F.lit(1).alias("n"))
        .unionByName(later.withColumn("n", F.lit(-1)))
        .unionByName(later.select("key", "part", F.concat("fails", F.lit("E")).alias("fails"), F.lit(1).alias("n")))
    )
    known = labels.groupBy(F.col(key).alias("key")).agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic")
    )
    marks = [F.coalesce(name, F.lit(False)).alias(name) for name in ("good", "toxic")]
    return counted.join(known, "key", "left").groupBy("part", "fails", *marks).agg(F.sum("n").alias("n"))


def audit_filters(counts: DataFrame) -> DataFrame:
    """What every filter does at every place of every order, from ``count_failures``.

    One row for each part, order and step.  ``kept`` are the documents left after the
    step, ``removed`` those that go here, ``redundant`` those that fail the filter but
    went before, ``unique_fails`` those that fail no other filter; ``good_lost`` and
    ``toxic_lost`` count labelled documents among the removed.  ``shapley`` adds up what
    the filter removes over all orders.
    """
    orders = F.array(*[F.lit("".join(order)) for order in permutations(FILTERS)])
    steps = counts.select("*", F.explode(orders).alias("filter_order")).select(
        "*", F.explode(F.sequence(F.lit(1), F.lit(len(FILTERS)))).alias("step")
    )
    letter = F.expr("substring(filter_order, step, 1)")
    gone_before = F.expr("translate(fails, substring(filter_order, 1, step - 1), '') != fails")
    gone_after = F.expr("translate(fails, substring(filter_order, 1, step), '') != fails")
    fails = F.contains("fails", letter)
    removed = fails & ~gone_before

    def total(condition: Column, count: Column = F.col("n")) -> Column:
        return F.sum(F.when(condition, count).otherwise(0)).cast("bigint")

    # Of the filters that a document fails, each comes first in the same number of orders.
    times_first = F.expr(f"n * ({factorial(len(FILTERS))} div length(fails))")
    return steps.groupBy("part", "filter_order", "step").agg(
        total(~gone_after).alias("kept"),
        total(removed).alias("removed"),
        total(fails & gone_before).alias("redundant"),
        total(F.col("fails") == letter).alias("unique_fails"),
        total(removed & F.col("good")).alias("good_lost"),
        total(removed & F.col("toxic")).alias("toxic_lost"),
        total(fails, times_first).alias("shapley"),
    )


# The same in plain SQL over the tables documents and labels.
FILTER_AUDIT_SQL = """
WITH texts AS (
    SELECT doc_id, coalesce(lang, '') AS part, coalesce(text, '') AS text FROM documents
), words AS (
    SELECT *, regexp_extract_all(text, '[^\\x20\\x09-\\x0D]+') AS words, min(doc_id) OVER (PARTITION BY text) AS first FROM texts
), flags AS (
    SELECT doc_id, part,
        [len(words) < 100,
         100 * len(list_distinct(words)) < 80 * len(words),
         100 * len(regexp_extract_all(text, '[A-Z]')) > 10 * length(text),
         regexp_matches(text, '[#$%&*|]'),
         doc_id > first] AS fails
    FROM words
), marked AS (
    SELECT part, fails, coalesce(quality = 1, false) AS good, coalesce(toxic = 1, false) AS toxic, count(*) AS n
    FROM flags LEFT JOIN labels USING (doc_id) GROUP BY ALL
), letters AS (
    SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS x
), orders AS (
    SELECT a.x || b.x || c.x || d.x || e.x AS filter_order
    FROM letters a, letters b, letters c, letters d, letters e
    WHERE len(list_distinct([a.x, b.x, c.x, d.x, e.x])) = 5
), removals AS (
    SELECT *, list_min(list_filter([1, 2, 3, 4, 5], lambda i: fails[ascii(filter_order[i]) - 64])) AS removed_at FROM marked, orders
), steps AS (
    SELECT *, fails[ascii(filter_order[step]) - 64] AS fails_here
    FROM removals, (SELECT unnest([1, 2, 3, 4, 5]) AS step)
), counts AS (
    SELECT part, filter_order, step,
        coalesce(sum(n) FILTER (removed_at IS NULL OR removed_at > step), 0) AS kept,
        coalesce(sum(n) FILTER (removed_at = step), 0) AS removed,
        coalesce(sum(n) FILTER (fails_here AND removed_at < step), 0) AS redundant,
        coalesce(sum(n) FILTER (fails_here AND len(list_filter(fails, lambda f: f)) = 1), 0) AS unique_fails,
        coalesce(sum(n) FILTER (removed_at = step AND good), 0) AS good_lost,
        coalesce(sum(n) FILTER (removed_at = step AND toxic), 0) AS toxic_lost
    FROM steps GROUP BY ALL
)
SELECT part, filter_order, step::int AS step, kept::bigint AS kept, removed::bigint AS removed, redundant::bigint AS redundant,
    unique_fails::bigint AS unique_fails, good_lost::bigint AS good_lost, toxic_lost::bigint AS toxic_lost,
    sum(removed) OVER (PARTITION BY part, filter_order[step])::bigint AS shapley
FROM counts
"""
