"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.session import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Root of every linked node: the smallest node that its links lead to.

    ``links`` has two bigint columns, ``a`` and ``b``, in any order, repeats
    allowed.  Returns ``node`` and ``root``, a row for each node that is linked
    to a smaller one; roots and nodes without links have no row.

    Each turn hooks the neighbours of every node to the smallest of them (the
    large-star and small-star steps of Kiveris et al., 2014), until only stars
    are left, in a number of turns that grows with the logarithm of the longest
    chain.  Only minima and joins are used, so a node may have any number of
    links.
    """
    high, low = F.greatest("a", "b"), F.least("a", "b")
    stars = stored(links.select(high.alias("node"), low.alias("root")).where("node > root").distinct())
    before = None
    while (state := _state(stars)) != before:
        before = state
        ways = stars.union(stars.select("root", "node")).toDF("node", "other")
        least = ways.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("root"))
        hooked = ways.join(least, "node").where("other > node").select(F.col("other").alias("node"), "root")
        least = hooked.groupBy("node").agg(F.min("root").alias("least"))
        moved = hooked.join(least, "node").select(F.col("root").alias("node"), F.col("least").alias("root"))
        stars = stored(moved.where("node > root").union(least).distinct())
    return stars


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("node", "root"))).first())
