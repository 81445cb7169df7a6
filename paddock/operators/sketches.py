"""Approximate aggregates: distinct counts and quantiles in bounded memory.

Both are mergeable sketches (HyperLogLog++ and Greenwald-Khanna), built on
the map side and merged after the shuffle, so each group costs a fixed
amount of memory however many rows it holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Relative standard deviation of the distinct-count sketch; 2% keeps the
# error under 5% for well over 95% of estimates.
DISTINCT_RSD = 0.02

# Quantile sketch accuracy: rank error at most 1 / accuracy of the rows.
QUANTILE_ACCURACY = 10_000


def approx_distinct_sessions(headers: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per packet type: approximate distinct sessions and (session, frame) pairs."""
    frame = F.concat_ws(":", F.col("session_uid"), F.col("frame_id").cast("string"))
    return headers.groupBy("packet_id").agg(
        F.approx_count_distinct("session_uid", rsd).alias("sessions"),
        F.approx_count_distinct(frame, rsd).alias("frames"),
    )


def approx_speed_quantiles(gold: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per session: approximate speed quartiles and 99th percentile."""
    q = F.percentile_approx("speed", [0.25, 0.5, 0.75, 0.99], accuracy)
    return gold.groupBy("session_uid").agg(q.alias("q")).select(
        "session_uid",
        F.col("q")[0].cast("int").alias("p25"),
        F.col("q")[1].cast("int").alias("p50"),
        F.col("q")[2].cast("int").alias("p75"),
        F.col("q")[3].cast("int").alias("p99"),
    )
