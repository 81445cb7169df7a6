"""Exploration queries over headers, silver, gold and timelines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.functions.clocks import clock, second_bucket


def packet_count(log: DataFrame) -> DataFrame:
    """One row: all packet log rows, malformed and repeated ones included."""
    return log.agg(F.count(F.lit(1)).alias("packets"))


def packet_type_counts(headers: DataFrame) -> DataFrame:
    """Packets per type, in numeric order of type."""
    return (
        headers.groupBy("packet_id")
        .agg(F.count(F.lit(1)).alias("packets"))
        .orderBy("packet_id")
    )


def laps_per_session(silver: DataFrame) -> DataFrame:
    """Exact number of distinct lap numbers per session."""
    return silver.groupBy("session_uid").agg(
        F.count_distinct("current_lap_num").alias("laps")
    )


def samples_per_second(timeline: DataFrame) -> DataFrame:
    """Samples per lap and whole second of the lap clock, sorted by both."""
    return (
        timeline.groupBy(
            F.col("current_lap_num"), second_bucket(F.col("lap_time")).alias("second")
        )
        .agg(F.count(F.lit(1)).alias("samples"))
        .orderBy("current_lap_num", "second")
    )


def lap_trace_per_second(silver: DataFrame) -> DataFrame:
    """The earliest sample of each session, lap and second of the lap clock.

    Earliest means smallest lap milliseconds, then frame id, then distance;
    ``min`` over a struct picks it in one partial-aggregated pass.
    """
    with_clock = silver.select(
        "session_uid",
        F.col("current_lap_num").alias("lap_number"),
        second_bucket(clock(F.col("current_lap_time_in_ms"))).alias("second"),
        F.struct(
            F.col("current_lap_time_in_ms").alias("ms"),
            F.col("frame_id").alias("frame"),
            F.col("lap_distance_meters").alias("distance"),
        ).alias("sample"),
    )
    first = with_clock.groupBy("session_uid", "lap_number", "second").agg(
        F.min("sample").alias("sample")
    )
    return first.select(
        "session_uid",
        "lap_number",
        "second",
        clock(F.col("sample.ms")).alias("lap_time"),
        F.col("sample.distance").alias("lap_distance_meters"),
    )


def in_lap_order(df: DataFrame) -> DataFrame:
    """Sort by session (as text), lap and lap time (as numbers), then frame."""
    keys = [F.col("session_uid").asc(), F.col("current_lap_num").asc(), F.col("current_lap_time_in_sec").asc()]
    if "frame_id" in df.columns:
        keys.append(F.col("frame_id").asc())
    return df.orderBy(*keys)


def in_session_order(timeline: DataFrame) -> DataFrame:
    """Sort a timeline by the session clock text (nulls last), then frame."""
    keys = [F.col("overall_session_time").asc_nulls_last()]
    if "frame_id" in timeline.columns:
        keys.append(F.col("frame_id").asc())
    return timeline.orderBy(*keys)


def preview(df: DataFrame, n: int = 5, order_by=None) -> DataFrame:
    """The first ``n`` rows in the given order (a top-n, not a sample).

    ``order_by`` is a function that sorts a DataFrame, or a list of sort
    columns.  Spark plans an ordered limit as a per-partition top-n followed
    by a merge of ``n`` rows per partition, with no global sort.
    """
    if order_by is None:
        return df.limit(n)
    ordered = order_by(df) if callable(order_by) else df.orderBy(*order_by)
    return ordered.limit(n)
