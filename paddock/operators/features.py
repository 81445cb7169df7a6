"""Gold: scaled per-sample lap features and the lap-time label.

The label of a row is the largest lap-clock time seen in its session and
lap.  It is computed as an aggregate joined back rather than as an unbounded
window: the aggregate is pre-combined on the map side and is one row per lap.
The join deals each lap out in slices, so that a lap with a large part of all
rows is spread over several tasks; a window would hold it in one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.functions.clocks import clock, session_clock
from paddock.functions.scalars import (
    DEFAULT_TRACK_LENGTH_M,
    as_percent,
    lap_percent,
    ms_to_seconds,
)

LAP_KEYS = ["session_uid", "current_lap_num"]

# Parts that the rows of a lap are dealt to, by the first of these columns there are.
LAP_SLICES = 16
SLICE = "lap_slice"
SLICED_BY = ["frame_id", "current_lap_time_in_ms", "current_lap_time_in_sec", "lap_distance_meters"]

# What has to be decoded for the labels, and for gold.
LABEL_FIELDS = ["current_lap_num", "current_lap_time_in_ms"]
GOLD_FIELDS = LABEL_FIELDS + [
    "speed",
    "throttle",
    "steer",
    "brake",
    "gear",
    "rpm",
    "drs",
    "rev_light_percentage",
    "engine_temp",
]

GOLD_COLUMNS = [
    "session_uid",
    "current_lap_num",
    "speed",
    "throttle",
    "steer",
    "brake",
    "gear",
    "rpm",
    "drs",
    "rev_light_percentage",
    "engine_temp",
    "current_lap_time_in_sec",
    "lap_distance_meters",
    "percentage_completed",
    "lap_time",
    "time_to_predict",
]

TIMELINE_COLUMNS = GOLD_COLUMNS[:-1] + ["overall_session_time", "time_to_predict"]


def lap_time_labels(silver: DataFrame) -> DataFrame:
    """One row per session and lap: the largest lap-clock seconds seen."""
    return silver.groupBy(*LAP_KEYS).agg(
        ms_to_seconds(F.max("current_lap_time_in_ms")).alias("time_to_predict")
    )


def with_lap_time_label(silver: DataFrame, labels: DataFrame | None = None) -> DataFrame:
    """Add ``time_to_predict`` to every row.

    ``labels`` is the result of ``lap_time_labels``.  Made from a silver of only
    the columns it needs, it spares a second pass over wide rows.

    The label is constant within a lap and at least each row's own lap time;
    a lap with one sample gets that sample's time, and unfinished laps get
    a partial label.  Filters on anything but session or lap must come after.
    """
    labels = lap_time_labels(silver) if labels is None else labels
    values = [c for c in SLICED_BY if c in silver.columns][:2]
    sliced = silver.withColumn(SLICE, F.pmod(F.hash(*values), F.lit(LAP_SLICES)))
    copies = labels.withColumn(SLICE, F.explode(F.sequence(F.lit(0), F.lit(LAP_SLICES - 1))))
    return sliced.join(copies, [*LAP_KEYS, SLICE], "inner").drop(SLICE)


def feature_columns(track_length_m: float = DEFAULT_TRACK_LENGTH_M):
    """The gold columns but the label, from silver."""
    return [
        F.col("session_uid"),
        F.col("current_lap_num").cast("int").alias("current_lap_num"),
        F.col("speed").cast("int").alias("speed"),
        as_percent(F.col("throttle")).alias("throttle"),
        F.col("steer").cast("float").alias("steer"),
        as_percent(F.col("brake")).alias("brake"),
        F.col("gear").cast("int").alias("gear"),
        F.col("rpm").cast("int").alias("rpm"),
        F.col("drs").cast("int").alias("drs"),
        F.col("rev_light_percentage").cast("int").alias("rev_light_percentage"),
        F.col("engine_temp").cast("int").alias("engine_temp"),
        ms_to_seconds(F.col("current_lap_time_in_ms")).alias("current_lap_time_in_sec"),
        F.col("lap_distance_meters").cast("float").alias("lap_distance_meters"),
        lap_percent(F.col("lap_distance_meters"), track_length_m).alias("percentage_completed"),
        clock(F.col("current_lap_time_in_ms")).alias("lap_time"),
    ]


def lap_features(
    silver: DataFrame,
    track_length_m: float = DEFAULT_TRACK_LENGTH_M,
    extra: list[str] | None = None,
    labels: DataFrame | None = None,
) -> DataFrame:
    """The 16-column gold table, one row per silver row, in no set order.

    ``extra`` carries further silver columns (such as ``frame_id``) after
    the gold columns.
    """
    labelled = with_lap_time_label(silver, labels)
    carried = [F.col(c) for c in (extra or [])]
    return labelled.select(*feature_columns(track_length_m), F.col("time_to_predict"), *carried)


def for_session(df: DataFrame, session_uid: str) -> DataFrame:
    return df.where(F.col("session_uid") == F.lit(str(session_uid)))


def for_lap(df: DataFrame, lap: int = 9) -> DataFrame:
    return df.where(F.col("current_lap_num") == F.lit(int(lap)))


def gold_one_lap(gold: DataFrame, lap: int = 9) -> DataFrame:
    """Gold rows of one lap number across all sessions (label computed first)."""
    return for_lap(gold, lap)


def busiest_session(silver: DataFrame) -> DataFrame:
    """One row: the session with the most rows, ties to the smallest uid."""
    counts = silver.groupBy("session_uid").agg(F.count(F.lit(1)).alias("rows"))
    return counts.orderBy(F.col("rows").desc(), F.col("session_uid").asc()).limit(1)


def resolve_session(silver: DataFrame, session_uid: str | None) -> str | None:
    """The given session id, or the busiest session's id (a single value)."""
    if session_uid is not None:
        return str(session_uid)
    row = busiest_session(silver).first()
    return None if row is None else row["session_uid"]


def session_timeline(
    silver: DataFrame,
    session_uid: str | None = None,
    track_length_m: float = DEFAULT_TRACK_LENGTH_M,
    extra: list[str] | None = None,
    labels: DataFrame | None = None,
) -> DataFrame:
    """The 17-column timeline of one session.

    The gold columns with ``overall_session_time`` (session clock with
    milliseconds) before the label.  The session defaults to the one with
    the most silver rows.  Filtering on the session before labelling gives
    the same labels, since a label never spans sessions.
    """
    chosen = resolve_session(silver, session_uid)
    one = for_session(silver, chosen) if chosen is not None else silver.limit(0)
    labelled = with_lap_time_label(one, labels)
    carried = [F.col(c) for c in (extra or [])]
    return labelled.select(
        *feature_columns(track_length_m),
        session_clock(F.col("session_timestamp")).alias("overall_session_time"),
        F.col("time_to_predict"),
        *carried,
    )


def lap_progress(silver: DataFrame, track_length_m: float = DEFAULT_TRACK_LENGTH_M) -> DataFrame:
    """The 8-column lap-progress view of on-track silver rows."""
    return silver.where(F.col("lap_distance_meters") >= 0).select(
        "session_uid",
        F.col("speed").cast("int").alias("speed"),
        as_percent(F.col("brake")).alias("brake"),
        as_percent(F.col("throttle")).alias("throttle"),
        "session_time",
        F.col("current_lap_num").cast("int").alias("lap_number"),
        ms_to_seconds(F.col("current_lap_time_in_ms")).alias("lap_time_sec"),
        lap_percent(F.col("lap_distance_meters"), track_length_m).alias("percentage_completed"),
    )


def lap_time_label_rows(silver: DataFrame, labels: DataFrame | None = None) -> DataFrame:
    """Per silver row: keys, frame, lap seconds and the lap's label."""
    return with_lap_time_label(silver, labels).select(
        "session_uid",
        F.col("current_lap_num").cast("int").alias("current_lap_num"),
        "frame_id",
        ms_to_seconds(F.col("current_lap_time_in_ms")).alias("current_lap_time_in_sec"),
        "time_to_predict",
    )


def wheel_averages(silver: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Row-wise mean of the four wheels of four channels, in double.

    Written as ``(w1 + w2 + w3 + w4) / 4``: a NaN pressure makes its mean
    NaN.
    """
    def mean4(prefix: str):
        total = sum((F.col(f"{prefix}_{i}").cast("double") for i in range(2, 5)), F.col(f"{prefix}_1").cast("double"))
        return total / 4

    carried = keep if keep is not None else ["session_uid", "frame_id"]
    return silver.select(
        *carried,
        mean4("brake_temp").alias("avg_brake_temp"),
        mean4("surface_tyre_temp").alias("avg_surface_tyre_temp"),
        mean4("inner_tyre_temp").alias("avg_inner_tyre_temp"),
        mean4("tyre_pressure").alias("avg_tyre_pressure"),
    )
