"""Ordered operations within a session that stay parallel on a hot session.

A window partitioned by session alone would send every row of a session to
one task, and one session can hold a large share of a log.  These helpers
cut each session's order key into buckets instead:

* work inside a bucket is an ordinary window over ``(session, bucket)``;
* what a bucket needs from earlier buckets (the last row before it, the
  latest run start) comes from a per-bucket summary, one row per bucket,
  which is small enough for a window per session.

Results are exact; the bucket width only changes how the work is split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BUCKET = "_bucket"


def _with_bucket(df: DataFrame, order: str, width: int) -> DataFrame:
    return df.withColumn(BUCKET, F.floor(F.col(order) / F.lit(width)))


def previous_row(
    df: DataFrame,
    partition: list[str],
    order: str,
    values: list[str],
    bucket_width: int = 4096,
) -> DataFrame:
    """Add ``prev_<v>`` for each value: the value on the previous row by ``order``.

    Rows are unique in ``partition + [order]``.  The first row of each
    partition gets nulls.
    """
    bucketed = _with_bucket(df, order, bucket_width)
    inner = Window.partitionBy(*partition, BUCKET).orderBy(order)
    with_lag = bucketed.select(
        "*", *[F.lag(v).over(inner).alias(f"prev_{v}") for v in values],
        F.lag(order).over(inner).alias("_prev_order"),
    )
    # Last row of every bucket, then the previous non-empty bucket's last row.
    last = bucketed.groupBy(*partition, BUCKET).agg(
        F.max_by(F.struct(*[F.col(v) for v in values]), F.col(order)).alias("_last")
    )
    across = Window.partitionBy(*partition).orderBy(BUCKET)
    carry = last.select(
        *partition, BUCKET, F.lag("_last").over(across).alias("_carry")
    )
    joined = with_lag.join(carry, partition + [BUCKET], "left")
    first_in_bucket = F.col("_prev_order").isNull()
    return joined.select(
        *df.columns,
        *[
            F.when(first_in_bucket, F.col(f"_carry.{v}")).otherwise(F.col(f"prev_{v}")).alias(f"prev_{v}")
            for v in values
        ],
    )


def run_starts(
    df: DataFrame,
    partition: list[str],
    order: str,
    is_start: str,
    bucket_width: int = 4096,
) -> DataFrame:
    """Add ``run_start``: the order value of the latest start row at or before each row.

    ``is_start`` is a boolean column marking rows that open a run.  Rows
    before any start get null.
    """
    bucketed = _with_bucket(df, order, bucket_width)
    start_order = F.when(F.col(is_start), F.col(order))
    inner = (
        Window.partitionBy(*partition, BUCKET)
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    local = bucketed.withColumn("_local_start", F.max(start_order).over(inner))
    per_bucket = bucketed.groupBy(*partition, BUCKET).agg(F.max(start_order).alias("_bucket_start"))
    earlier = (
        Window.partitionBy(*partition)
        .orderBy(BUCKET)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carry = per_bucket.select(
        *partition, BUCKET, F.max("_bucket_start").over(earlier).alias("_carry_start")
    )
    joined = local.join(carry, partition + [BUCKET], "left")
    return joined.select(
        *df.columns, F.coalesce(F.col("_local_start"), F.col("_carry_start")).alias("run_start")
    )


def trailing_range_mean(
    df: DataFrame,
    partition: list[str],
    order: str,
    width: float,
    values: list[str],
) -> DataFrame:
    """For each row, means of ``values`` over rows with order in [t - width, t].

    Rows are cut into buckets of ``width``; a row at t in bucket b can only
    see rows of buckets b - 1 and b, so each row is also copied into the
    next bucket as a look-back row.  A range window over each
    ``(partition, bucket)`` then sees exactly the rows it needs.  Rows with
    equal order values are all in each other's window.  Adds ``mean_<v>``
    and ``window_rows``.
    """
    key = F.col(order).cast("double")
    # Infinite times, NaN and times too large to count in widths are near nothing
    # but themselves: one bucket holds them, without look-back rows.
    countable = F.abs(key) < width * 2.0**60
    bucket = F.when(countable, F.floor(key / F.lit(float(width))))
    home = F.struct(bucket.alias(BUCKET), F.lit(True).alias("_home"))
    look_back = F.struct((bucket + 1).alias(BUCKET), F.lit(False).alias("_home"))
    copies = F.when(countable, F.array(home, look_back)).otherwise(F.array(home))
    both = df.select("*", key.alias("_t"), F.inline(copies))
    keys = ", ".join(f"`{c}`" for c in partition + [BUCKET])
    frame = (
        f"OVER (PARTITION BY {keys} ORDER BY `_t` "
        f"RANGE BETWEEN {float(width)!r} PRECEDING AND CURRENT ROW)"
    )
    out = both.select(
        "*",
        *[F.expr(f"avg(CAST(`{v}` AS DOUBLE)) {frame}").alias(f"mean_{v}") for v in values],
        F.expr(f"count(1) {frame}").alias("window_rows"),
    )
    return out.where(F.col("_home")).drop("_t", BUCKET, "_home")
