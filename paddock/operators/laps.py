"""Lap and session summaries from lap packets, silver and gold.

Aggregations here group by session and lap; Spark combines them on the map
side first, so even a session that holds a large share of the log sends only
one partial row per lap and task through the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.functions.clocks import clock
from paddock.functions.scalars import as_percent, ms_to_seconds
from paddock.operators.sequence import previous_row

LAP_KEYS = ["session_uid", "current_lap_num"]


def completed_lap_times(laps: DataFrame) -> DataFrame:
    """Official time of each completed lap, as reported on the next lap.

    Lap L is completed when a packet of lap L + 1 reports a last lap time
    above zero; its time is the value most often reported there, ties to
    the smaller value.
    """
    reported = laps.where(F.col("last_lap_time") > 0).groupBy(
        "session_uid", "current_lap_num", "last_lap_time"
    ).agg(F.count(F.lit(1)).alias("reports"))
    mode = reported.groupBy("session_uid", "current_lap_num").agg(
        F.max(F.struct(F.col("reports"), (-F.col("last_lap_time")).alias("neg"))).alias("best")
    )
    return mode.select(
        "session_uid",
        (F.col("current_lap_num") - 1).cast("int").alias("lap"),
        (-F.col("best.neg")).cast("bigint").alias("lap_time_ms"),
        clock(-F.col("best.neg")).alias("lap_clock"),
    )


def best_lap_per_session(completed: DataFrame) -> DataFrame:
    """Fastest completed lap of each session, ties to the smaller lap."""
    best = completed.groupBy("session_uid").agg(
        F.min(F.struct("lap_time_ms", "lap")).alias("best"),
        F.count(F.lit(1)).alias("laps_completed"),
    )
    return best.select(
        "session_uid",
        F.col("best.lap").alias("lap"),
        F.col("best.lap_time_ms").alias("lap_time_ms"),
        "laps_completed",
    )


def sector_times(laps: DataFrame) -> DataFrame:
    """Sector one and two times of each lap, from its last lap packet.

    The last packet is the one with the largest overall frame id (ties: the
    largest lap clock).  A sector time is null until the car has reached the
    next sector.
    """
    last = laps.groupBy(*LAP_KEYS).agg(
        F.max(
            F.struct(
                "overall_frame_id",
                "current_lap_time_in_ms",
                "sector",
                "sector_one_time_sc",
                "sector_one_time_ms",
                "sector_two_time_sc",
                "sector_two_time_ms",
            )
        ).alias("p")
    )
    one = F.col("p.sector_one_time_sc").cast("bigint") * 60000 + F.col("p.sector_one_time_ms")
    two = F.col("p.sector_two_time_sc").cast("bigint") * 60000 + F.col("p.sector_two_time_ms")
    return last.select(
        "session_uid",
        F.col("current_lap_num").cast("int").alias("current_lap_num"),
        F.when(F.col("p.sector") >= 1, one).alias("sector_one_ms"),
        F.when(F.col("p.sector") >= 2, two).alias("sector_two_ms"),
        F.col("p.sector").alias("last_sector"),
    )


def lap_summary(silver: DataFrame) -> DataFrame:
    """Per session and lap: samples, speed, pedals, distance and label.

    Computed straight from silver in one aggregation; the label is the
    lap's largest lap-clock seconds, as in gold.  NaN distances win the
    maximum, as Spark orders NaN above every number.
    """
    return silver.groupBy(*LAP_KEYS).agg(
        F.count(F.lit(1)).alias("samples"),
        F.max("speed").alias("max_speed"),
        F.avg(F.col("speed").cast("double")).alias("avg_speed"),
        F.avg(as_percent(F.col("throttle"))).alias("avg_throttle"),
        F.avg(as_percent(F.col("brake"))).alias("avg_brake"),
        F.max("lap_distance_meters").alias("max_distance"),
        ms_to_seconds(F.max("current_lap_time_in_ms")).alias("time_to_predict"),
    )


def session_summary(silver: DataFrame) -> DataFrame:
    """Per session: rows, laps, frame span, top speed and clock span."""
    return silver.groupBy("session_uid").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("current_lap_num").alias("laps"),
        F.min("overall_frame_id").alias("first_frame"),
        F.max("overall_frame_id").alias("last_frame"),
        F.max("speed").alias("max_speed"),
        F.min(F.col("session_timestamp").cast("double")).alias("min_session_timestamp"),
        F.max(F.col("session_timestamp").cast("double")).alias("max_session_timestamp"),
    )


def frame_gaps(telemetry: DataFrame) -> DataFrame:
    """Lost telemetry frames per session, from gaps in the overall counter."""
    frames = telemetry.select("session_uid", "overall_frame_id").distinct()
    spans = frames.groupBy("session_uid").agg(
        F.min("overall_frame_id").alias("first_frame"),
        F.max("overall_frame_id").alias("last_frame"),
        F.count(F.lit(1)).alias("frames_seen"),
    )
    return spans.withColumn(
        "frames_missing", F.col("last_frame") - F.col("first_frame") + 1 - F.col("frames_seen")
    )


def flashback_events(telemetry: DataFrame) -> DataFrame:
    """Points where a session's frame counter jumps back.

    Distinct ``(session, overall frame, frame)`` rows are ordered by the
    overall counter, which never repeats; a flashback is a row whose frame
    id is smaller than the previous row's.
    """
    frames = telemetry.select("session_uid", "overall_frame_id", "frame_id").distinct()
    with_prev = previous_row(frames, ["session_uid"], "overall_frame_id", ["frame_id"])
    return with_prev.where(F.col("frame_id") < F.col("prev_frame_id")).select(
        "session_uid",
        "overall_frame_id",
        F.col("prev_frame_id").alias("frame_before"),
        F.col("frame_id").alias("frame_after"),
        (F.col("prev_frame_id") - F.col("frame_id")).alias("frames_rewound"),
    )


def pit_lane_events(laps: DataFrame) -> DataFrame:
    """Pit-lane entries and exits per session, from lap-state packets.

    Packets are made unique per session and overall frame, then ordered by
    the overall counter; an entry is a packet whose pit status is above
    zero after one at zero, an exit the reverse.  Each event carries the lap
    and the pit-lane clock the packet reports.
    """
    samples = laps.groupBy("session_uid", "overall_frame_id").agg(
        F.max(F.struct("pit_status", "current_lap_num", "pit_lane_time_in_ms")).alias("s")
    ).select(
        "session_uid",
        "overall_frame_id",
        F.col("s.pit_status").alias("pit_status"),
        F.col("s.current_lap_num").alias("current_lap_num"),
        F.col("s.pit_lane_time_in_ms").alias("pit_lane_time_in_ms"),
    )
    with_prev = previous_row(samples, ["session_uid"], "overall_frame_id", ["pit_status"])
    entered = (F.col("prev_pit_status") == 0) & (F.col("pit_status") > 0)
    left = (F.col("prev_pit_status") > 0) & (F.col("pit_status") == 0)
    return with_prev.where(entered | left).select(
        "session_uid",
        "overall_frame_id",
        "current_lap_num",
        F.when(entered, F.lit("pit_entry")).otherwise(F.lit("pit_exit")).alias("event"),
        "pit_lane_time_in_ms",
    )
