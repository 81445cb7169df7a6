"""Driving dynamics from silver: gears, distance segments, temperatures,
smoothed speed and braking zones."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paddock.functions.scalars import as_percent
from paddock.operators.sequence import previous_row, run_starts, trailing_range_mean
from paddock.session import stored

LAP_KEYS = ["session_uid", "current_lap_num"]


def _mean4(prefix: str):
    total = F.col(f"{prefix}_1").cast("double")
    for i in range(2, 5):
        total = total + F.col(f"{prefix}_{i}").cast("double")
    return total / 4


def tyre_temperature_by_lap(silver: DataFrame) -> DataFrame:
    """Per lap: mean wheel-averaged tyre and brake temperatures, engine
    temperature, and the peak wheel-averaged brake temperature."""
    return silver.groupBy(*LAP_KEYS).agg(
        F.avg(_mean4("surface_tyre_temp")).alias("mean_surface_tyre_temp"),
        F.avg(_mean4("inner_tyre_temp")).alias("mean_inner_tyre_temp"),
        F.avg(_mean4("brake_temp")).alias("mean_brake_temp"),
        F.avg(F.col("engine_temp").cast("double")).alias("mean_engine_temp"),
        F.max(_mean4("brake_temp")).alias("max_brake_temp"),
    )


def gear_time_share(gold: DataFrame) -> DataFrame:
    """Share of each lap's samples spent in each gear (-1 reverse, 0 neutral).

    The per-lap totals come from a window over the already aggregated
    rows, at most a few per lap.
    """
    per_gear = gold.groupBy("session_uid", "current_lap_num", "gear").agg(
        F.count(F.lit(1)).alias("samples")
    )
    lap = Window.partitionBy("session_uid", "current_lap_num")
    return per_gear.withColumn("share", F.col("samples") / F.sum("samples").over(lap))


def distance_binned_speed(silver: DataFrame, bin_m: float = 100.0) -> DataFrame:
    """Mean speed and pedal use per 100-metre segment of each lap.

    Samples with a non-finite distance are left out.
    """
    distance = F.col("lap_distance_meters").cast("double")
    finite = ~F.isnan(distance) & (F.abs(distance) != F.lit(float("inf"))) & distance.isNotNull()
    return (
        silver.where(finite)
        .groupBy(
            "session_uid",
            F.col("current_lap_num").cast("int").alias("current_lap_num"),
            F.floor(distance / F.lit(bin_m)).alias("bin"),
        )
        .agg(
            F.count(F.lit(1)).alias("samples"),
            F.avg(F.col("speed").cast("double")).alias("avg_speed"),
            F.avg(as_percent(F.col("throttle"))).alias("avg_throttle"),
            F.avg(as_percent(F.col("brake"))).alias("avg_brake"),
        )
    )


def rolling_speed_one_second(silver: DataFrame, seconds: float = 1.0) -> DataFrame:
    """Speed and throttle averaged over the trailing second of session time."""
    rolled = trailing_range_mean(
        silver.select("session_uid", "frame_id", "overall_frame_id", "session_timestamp", "speed", "throttle"),
        ["session_uid"],
        "session_timestamp",
        seconds,
        ["speed", "throttle"],
    )
    return rolled.select(
        "session_uid",
        "frame_id",
        "overall_frame_id",
        F.col("mean_speed").alias("rolling_speed"),
        F.col("mean_throttle").alias("rolling_throttle"),
        "window_rows",
    )


def braking_zones(silver: DataFrame) -> DataFrame:
    """Maximal runs of consecutive samples with the brake pressed, per lap.

    Samples are first made unique per session and overall frame (keeping the
    one with the largest brake; of equals that of the earliest lap, then the
    shortest distance).  Ordered by the overall frame counter, a
    run opens on a braking sample whose previous sample was not braking or
    belonged to another lap.  The samples are stored, since ordered scans read
    them several times.
    """
    samples = silver.groupBy("session_uid", "overall_frame_id").agg(
        F.max_by(
            F.struct("brake", "current_lap_num", "lap_distance_meters"),
            F.struct("brake", -F.col("current_lap_num").cast("int"), -F.col("lap_distance_meters")),
        ).alias("s")
    ).select(
        "session_uid",
        "overall_frame_id",
        F.col("s.brake").alias("brake"),
        F.col("s.current_lap_num").alias("current_lap_num"),
        F.col("s.lap_distance_meters").alias("lap_distance_meters"),
    )
    with_prev = previous_row(
        stored(samples), ["session_uid"], "overall_frame_id", ["brake", "current_lap_num"]
    )
    braking = F.col("brake") > 0
    opens = braking & (
        F.col("prev_brake").isNull()
        | ~(F.col("prev_brake") > 0)
        | (F.col("prev_current_lap_num") != F.col("current_lap_num"))
    )
    marked = with_prev.withColumn("_opens", opens)
    runs = run_starts(marked, ["session_uid"], "overall_frame_id", "_opens")
    in_zone = runs.where(braking)
    return in_zone.groupBy("session_uid", F.col("run_start").alias("start_frame")).agg(
        F.first("current_lap_num").alias("current_lap_num"),
        F.max("overall_frame_id").alias("end_frame"),
        F.count(F.lit(1)).alias("samples"),
        F.min_by("lap_distance_meters", "overall_frame_id").alias("start_distance"),
        F.max("brake").alias("max_brake"),
    ).select(
        "session_uid", "current_lap_num", "start_frame", "end_frame", "samples", "start_distance", "max_brake"
    )
