"""Every car of a session, not only the first record of each packet.

Rows are combined by session, car and lap before they are shuffled, so a long race
with a full field sends one row per lap and task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paddock.operators.decode import decode_body, decode_cars
from paddock.operators.layouts import BOTH_PRESSURES, LAP, LAP_PACKET_ID, TELEMETRY_PACKET_ID

CAR_LAP = ["session_uid", "car_index", "current_lap_num"]
SEGMENT_METERS = 100
# Tyre pressures that a car can have, in psi.
LEAST_PRESSURE, MOST_PRESSURE = 10, 50


def car_laps(log: DataFrame, *fields: str, column: str = "string", on_error: str = "drop") -> DataFrame:
    """Lap state of every car in every lap packet, narrowed to the named fields."""
    header = ["session_uid", "overall_frame_id", "player_car_index"]
    return decode_cars(log, LAP_PACKET_ID, LAP.select(fields), header, column, on_error)


def race_lap_chart(log: DataFrame, column: str = "string") -> DataFrame:
    """Position, gap to the leader and lap time of every car on each of its laps.

    Position and gap are those of the car's last record on the lap.  A lap's time is
    the one that the car's records on the next lap report most often, ties to the
    shorter; null if there is none.
    """
    fields = (
        "last_lap_time", "current_lap_time_in_ms", "delta_to_race_leader_ms", "car_position", "current_lap_num",
    )
    latest = F.struct(
        "overall_frame_id",
        "current_lap_time_in_ms",
        (-F.col("car_position")).alias("position"),
        (-F.col("delta_to_race_leader_ms")).alias("gap"),
    )
    by_report = car_laps(log, *fields, column=column).groupBy(*CAR_LAP, "last_lap_time").agg(
        F.count(F.lit(1)).alias("reports"),
        F.max(latest).alias("last"),
        F.max(F.col("player_car_index") == F.col("car_index")).alias("is_player"),
    )
    report = F.when(F.col("last_lap_time") > 0, F.struct((-F.col("reports")).alias("reports"), "last_lap_time"))
    laps = by_report.groupBy(*CAR_LAP).agg(
        F.max("last").alias("last"), F.max("is_player").alias("is_player"), F.min(report).alias("before")
    )
    # One row a lap: a car has few of them.
    following = Window.partitionBy("session_uid", "car_index").orderBy("current_lap_num")
    next_lap = F.lead(F.struct("current_lap_num", "before")).over(following)
    return laps.select(
        "session_uid",
        "car_index",
        F.col("current_lap_num").alias("lap"),
        (-F.col("last.position")).alias("car_position"),
        (-F.col("last.gap")).alias("gap_to_leader_ms"),
        F.when(next_lap["current_lap_num"] == F.col("current_lap_num") + 1, next_lap["before"]["last_lap_time"]).alias("lap_time_ms"),
        "is_player",
    )


def lap_delta_trace(log: DataFrame, segment_m: int = SEGMENT_METERS, column: str = "string") -> DataFrame:
    """Each car's lap clock on entering every stretch of track, against the session's fastest.

    A segment without a record of the car has no row.
    """
    distance = F.col("lap_distance_meters").cast("double")
    records = car_laps(log, "current_lap_time_in_ms", "lap_distance_meters", "current_lap_num", column=column)
    entries = (
        records.where((distance >= 0) & (distance < float("inf")))
        .groupBy(*CAR_LAP, F.floor(distance / segment_m).cast("bigint").alias("segment"))
        .agg(F.min("current_lap_time_in_ms").alias("entry_ms"))
    )
    # All cars and laps of one session in one segment: some thousands of rows.
    fastest = F.min("entry_ms").over(Window.partitionBy("session_uid", "segment"))
    return entries.select(
        "session_uid",
        "car_index",
        F.col("current_lap_num").alias("lap"),
        "segment",
        "entry_ms",
        (F.col("entry_ms") - fastest).alias("delta_ms"),
    )


def telemetry_layout_check(log: DataFrame, column: str = "string") -> DataFrame:
    """Which telemetry layout fits each game version, told from the tyre pressures.

    Every packet is read in both layouts in one pass.  A reading is plausible if all
    four pressures are ones a tyre can have.  The layout with more plausible readings
    fits; with equal numbers neither does.
    """
    version = ["packet_format", "game_major_version", "game_minor_version"]
    packets = decode_body(log, TELEMETRY_PACKET_ID, BOTH_PRESSURES, column)

    def plausible(layout: str):
        readings = [F.col(f"{layout}_{wheel}").between(LEAST_PRESSURE, MOST_PRESSURE) for wheel in range(1, 5)]
        return F.count_if(readings[0] & readings[1] & readings[2] & readings[3])

    counts = packets.groupBy(*version).agg(
        F.count(F.lit(1)).alias("packets"), plausible("gapped").alias("gapped"), plausible("contiguous").alias("contiguous")
    )
    rows = [
        F.struct(F.lit(name).alias("layout"), F.col(name).alias("plausible"), (F.col(name) > F.col(other)).alias("fits"))
        for name, other in (("gapped", "contiguous"), ("contiguous", "gapped"))
    ]
    return counts.select(*version, "packets", F.inline(F.array(*rows))).select(*version, "layout", "packets", "plausible", "fits")
