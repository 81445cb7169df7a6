"""Silver: car telemetry aligned with lap state, frame by frame.

Both sides are decoded from the same log and joined on
``(session_uid, frame_id)``.  The lap side is narrowed to the ten columns
silver keeps and filtered on lap distance before the join, so the shuffle
carries only what the result needs.  The join key spreads even the longest
session over many frames, so no single task receives a hot key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.functions.clocks import session_time
from paddock.operators.decode import PACKET, decode_headers, decode_laps, decode_telemetry, type_hint
from paddock.operators.layouts import (
    HEADER,
    LAP_PACKET_ID,
    SILVER_LAP_FIELDS,
    TELEMETRY_GAPPED,
    TELEMETRY_PACKET_ID,
)

FRAME_KEYS = ["session_uid", "frame_id"]

SILVER_COLUMNS = (
    HEADER.names + TELEMETRY_GAPPED.names + ["session_time"] + list(SILVER_LAP_FIELDS)
)


def on_track(df: DataFrame) -> DataFrame:
    """Keep rows with lap distance >= 0.

    Null distances are dropped; NaN is kept, because Spark orders NaN above
    every number.
    """
    return df.where(F.col("lap_distance_meters") >= 0)


def align_frames(telemetry: DataFrame, laps: DataFrame) -> DataFrame:
    """Inner join of telemetry and lap rows on session and frame, on track.

    Every pair counts: repeated packets or frame ids multiply rows, and
    unmatched frames vanish.  Header columns come from the telemetry side.
    """
    lap_fields = [f for f in SILVER_LAP_FIELDS if f in laps.columns]
    lap_side = on_track(laps.select(*FRAME_KEYS, *lap_fields))
    joined = telemetry.join(lap_side, FRAME_KEYS, "inner")
    telemetry_columns = [c for c in telemetry.columns]
    return joined.select(
        *telemetry_columns,
        session_time(F.col("session_timestamp")).alias("session_time"),
        *lap_fields,
    )


def silver_frames(
    log: DataFrame,
    layout: str = "gapped",
    column: str = "string",
    on_error: str = "drop",
    method: str = "arrow",
    fields: list[str] | None = None,
    session_uid: str | None = None,
) -> DataFrame:
    """Silver rows straight from a raw packet log.

    ``fields`` names the telemetry and lap columns to decode, all by default;
    header columns, ``session_time`` and the lap distance are always there.
    ``session_uid`` narrows both sides to one session before they are decoded.
    """
    lap_fields, telemetry_fields = list(SILVER_LAP_FIELDS), None
    if fields is not None:
        lap_fields = [f for f in SILVER_LAP_FIELDS if f in fields or f == "lap_distance_meters"]
        telemetry_fields = [f for f in fields if f not in SILVER_LAP_FIELDS]
    telemetry = decode_telemetry(
        log, layout, column, on_error, method, fields=telemetry_fields, session_uid=session_uid
    )
    laps = decode_laps(log, lap_fields, column, on_error, method, session_uid=session_uid)
    return align_frames(telemetry, laps)


def matched_sessions(silver: DataFrame) -> DataFrame:
    """Distinct sessions with at least one matched, on-track frame."""
    return silver.select("session_uid").distinct()


def session_row_counts(telemetry: DataFrame) -> DataFrame:
    """Telemetry rows per session, repeats and flashback frames counted."""
    return telemetry.groupBy("session_uid").agg(F.count(F.lit(1)).alias("rows"))


def distinct_sessions(laps: DataFrame) -> DataFrame:
    return laps.select("session_uid").distinct()


def unmatched_frames(telemetry: DataFrame, laps: DataFrame) -> DataFrame:
    """Per session: frames with only telemetry, only lap state, or both.

    A frame is a distinct ``(session_uid, frame_id)``.  Instead of an outer
    join, both sides are tagged and unioned, and one aggregation by frame
    says which sides it was seen on; the counts per session follow from a
    second, much smaller aggregation.
    """
    tagged = telemetry.select(*FRAME_KEYS, F.lit(1).alias("t"), F.lit(0).alias("l")).unionByName(
        laps.select(*FRAME_KEYS, F.lit(0).alias("t"), F.lit(1).alias("l"))
    )
    frames = tagged.groupBy(*FRAME_KEYS).agg(F.max("t").alias("t"), F.max("l").alias("l"))
    return frames.groupBy("session_uid").agg(
        F.sum(F.when((F.col("t") == 1) & (F.col("l") == 0), 1).otherwise(0)).cast("bigint").alias("telemetry_only"),
        F.sum(F.when((F.col("t") == 0) & (F.col("l") == 1), 1).otherwise(0)).cast("bigint").alias("lap_only"),
        F.sum(F.when((F.col("t") == 1) & (F.col("l") == 1), 1).otherwise(0)).cast("bigint").alias("matched"),
    )


def duplicate_frame_keys(log: DataFrame, column: str = "string") -> DataFrame:
    """Join keys seen more than once: same session, frame and packet type.

    ``copies`` counts the rows of a key, ``distinct_payloads`` the different
    packets among them (1 for pure re-deliveries, more after a flashback).
    Packets are compared by a 64-bit hash, a CRC-32 and the length of their
    bytes (about 96 bits, so two different packets of one key colliding is
    negligible), so only 16 bytes per row travel through the shuffle; copies
    of one packet are first collapsed on the map side.  Packet types are
    read from the base64 text first, so other types are never decoded.
    """
    hint = type_hint(F.col(column))
    candidates = log.where(hint.isNull() | hint.isin(TELEMETRY_PACKET_ID, LAP_PACKET_ID))
    headers = decode_headers(candidates, column, on_error="drop", keep_payload=False, keep_bytes=True)
    typed = headers.where(F.col("packet_id").isin(TELEMETRY_PACKET_ID, LAP_PACKET_ID))
    keys = ["session_uid", "frame_id", "packet_id"]
    per_payload = typed.groupBy(
        *keys, F.xxhash64(PACKET).alias("h"), F.crc32(PACKET).alias("crc"), F.length(PACKET).alias("n")
    ).agg(F.count(F.lit(1)).alias("c"))
    return (
        per_payload.groupBy(*keys)
        .agg(F.sum("c").alias("copies"), F.count(F.lit(1)).alias("distinct_payloads"))
        .where(F.col("copies") > 1)
        .select(*keys, "copies", "distinct_payloads")
    )
