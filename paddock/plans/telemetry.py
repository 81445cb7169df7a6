"""Telemetry jobs over a lake folder's packet log.

Each function takes ``(spark, lake_dir)``, reads the raw packet log from
the folder and returns the job's result as a DataFrame.
"""

from __future__ import annotations

import uuid

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from paddock.operators import align, cars, decode, dynamics, explore, features, monitoring, quality, sketches
from paddock.operators import laps as laps_ops
from paddock.operators import model
from paddock.operators.layouts import LAP_PACKET_ID, TELEMETRY_PACKET_ID, Layout
from paddock.plans.tables import packet_log
from paddock.session import join_path, shared_dir, stored
from paddock.sources.lake import read_table, write_table

TEMPERATURES = ("brake_temp", "surface_tyre_temp", "inner_tyre_temp")


def _wheels(*channels: str) -> list[str]:
    """Names of the four columns, one a wheel, of each channel."""
    return [f"{channel}_{wheel}" for channel in channels for wheel in range(1, 5)]


def _silver(spark: SparkSession, lake_dir: str, *fields: str) -> DataFrame:
    """Silver with only the named telemetry and lap columns decoded."""
    return align.silver_frames(packet_log(spark, lake_dir), fields=list(fields))


def _labels(spark: SparkSession, lake_dir: str, session_uid: str | None = None) -> DataFrame:
    log = packet_log(spark, lake_dir)
    return features.lap_time_labels(align.silver_frames(log, fields=features.LABEL_FIELDS, session_uid=session_uid))


def _gold(spark: SparkSession, lake_dir: str, extra=None) -> DataFrame:
    silver = _silver(spark, lake_dir, *features.GOLD_FIELDS)
    return features.lap_features(silver, extra=extra, labels=_labels(spark, lake_dir))


def _timeline(spark: SparkSession, lake_dir: str, session_uid: str | None, extra=None) -> DataFrame:
    """One session's timeline; only packets of that session are decoded for it."""
    chosen = features.resolve_session(_silver(spark, lake_dir), session_uid) or ""
    silver = align.silver_frames(packet_log(spark, lake_dir), fields=features.GOLD_FIELDS, session_uid=chosen)
    return features.session_timeline(silver, chosen, extra=extra, labels=_labels(spark, lake_dir, chosen))


def packet_headers(spark: SparkSession, lake_dir: str) -> DataFrame:
    """The 12 header fields of every decodable packet, with its text."""
    return decode.decode_headers(packet_log(spark, lake_dir))


def decode_drop_malformed(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Headers with malformed rows silently dropped."""
    return decode.decode_headers(packet_log(spark, lake_dir), on_error="drop")


def decode_strict(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Headers, failing the job on the first malformed packet."""
    return decode.decode_headers(packet_log(spark, lake_dir), on_error="fail")


def packet_count(spark: SparkSession, lake_dir: str) -> DataFrame:
    return explore.packet_count(packet_log(spark, lake_dir))


def packet_type_counts(spark: SparkSession, lake_dir: str) -> DataFrame:
    headers = decode.decode_headers(packet_log(spark, lake_dir), keep_payload=False)
    return explore.packet_type_counts(headers)


def packets_of_type(spark: SparkSession, lake_dir: str, packet_id: int = TELEMETRY_PACKET_ID) -> DataFrame:
    return decode.packets_of_type(decode.decode_headers(packet_log(spark, lake_dir)), packet_id)


def malformed_packet_quarantine(spark: SparkSession, lake_dir: str, table: str = "packet_quarantine") -> DataFrame:
    """Set aside undecodable log rows with their reason, as a stored table."""
    bad = decode.malformed_packets(packet_log(spark, lake_dir))
    path = join_path(shared_dir(spark), "lake", "quarantine", table)
    write_table(bad, table, path=path, mode="overwrite")
    return read_table(spark, table)


def telemetry_decode(spark: SparkSession, lake_dir: str) -> DataFrame:
    return decode.decode_telemetry(packet_log(spark, lake_dir), "gapped")


def telemetry_decode_contiguous(spark: SparkSession, lake_dir: str) -> DataFrame:
    return decode.decode_telemetry(packet_log(spark, lake_dir), "contiguous")


def lap_decode(spark: SparkSession, lake_dir: str) -> DataFrame:
    return decode.decode_laps(packet_log(spark, lake_dir))


# A caller-given layout: the header fields that place any packet in its
# session's timeline, whatever its type.
FRAME_PLACE_LAYOUT = Layout(
    "frame_place",
    (
        ("packet_id", 6, "u8"),
        ("session_uid", 7, "u64"),
        ("session_timestamp", 15, "f32"),
        ("frame_id", 19, "u32"),
        ("overall_frame_id", 23, "u32"),
    ),
)


def decode_records_by_layout(
    spark: SparkSession, lake_dir: str, layout: Layout = FRAME_PLACE_LAYOUT
) -> DataFrame:
    """Decode the log by a layout given at call time, dropping short rows."""
    log = packet_log(spark, lake_dir)
    return decode.decode_records(log, "string", layout, on_error="drop", keep=["received_at", "listener"])


def silver_frames(spark: SparkSession, lake_dir: str) -> DataFrame:
    return align.silver_frames(packet_log(spark, lake_dir))


def matched_sessions(spark: SparkSession, lake_dir: str) -> DataFrame:
    return align.matched_sessions(_silver(spark, lake_dir))


def session_row_counts(spark: SparkSession, lake_dir: str) -> DataFrame:
    return align.session_row_counts(decode.decode_telemetry(packet_log(spark, lake_dir), fields=[]))


def distinct_sessions(spark: SparkSession, lake_dir: str) -> DataFrame:
    return align.distinct_sessions(decode.decode_laps(packet_log(spark, lake_dir), ["current_lap_num"]))


def laps_per_session(spark: SparkSession, lake_dir: str) -> DataFrame:
    return explore.laps_per_session(_silver(spark, lake_dir, "current_lap_num"))


def unmatched_frames(spark: SparkSession, lake_dir: str) -> DataFrame:
    log = packet_log(spark, lake_dir)
    telemetry = decode.decode_body(log, TELEMETRY_PACKET_ID, _frame_only(90))
    laps = decode.decode_body(log, LAP_PACKET_ID, _frame_only(79))
    return align.unmatched_frames(telemetry, laps)


def _frame_only(size: int) -> Layout:
    """No body fields, but the packet must be complete for its type."""
    return Layout("frame", (), size)


def duplicate_frame_keys(spark: SparkSession, lake_dir: str) -> DataFrame:
    return align.duplicate_frame_keys(packet_log(spark, lake_dir))


def gold_features(spark: SparkSession, lake_dir: str) -> DataFrame:
    return _gold(spark, lake_dir)


def lap_time_label(spark: SparkSession, lake_dir: str) -> DataFrame:
    silver = _silver(spark, lake_dir, *features.LABEL_FIELDS)
    return features.lap_time_label_rows(silver, _labels(spark, lake_dir))


def gold_one_lap(spark: SparkSession, lake_dir: str, lap: int = 9) -> DataFrame:
    return features.gold_one_lap(_gold(spark, lake_dir), lap)


def lap_progress(spark: SparkSession, lake_dir: str) -> DataFrame:
    silver = _silver(spark, lake_dir, "speed", "brake", "throttle", *features.LABEL_FIELDS)
    return features.lap_progress(silver)


def session_timeline(spark: SparkSession, lake_dir: str, session_uid: str | None = None) -> DataFrame:
    return _timeline(spark, lake_dir, session_uid)


def samples_per_second(spark: SparkSession, lake_dir: str, session_uid: str | None = None) -> DataFrame:
    return explore.samples_per_second(session_timeline(spark, lake_dir, session_uid))


def session_second_profile(spark: SparkSession, lake_dir: str, session_uid: str | None = None) -> DataFrame:
    """One session's timeline, then samples per lap and second of lap clock."""
    return samples_per_second(spark, lake_dir, session_uid)


def lap_trace_per_second(spark: SparkSession, lake_dir: str) -> DataFrame:
    return explore.lap_trace_per_second(_silver(spark, lake_dir, *features.LABEL_FIELDS))


def lap_order(spark: SparkSession, lake_dir: str) -> DataFrame:
    return explore.in_lap_order(_gold(spark, lake_dir, extra=["frame_id"]))


def session_order(spark: SparkSession, lake_dir: str, session_uid: str | None = None) -> DataFrame:
    return explore.in_session_order(_timeline(spark, lake_dir, session_uid, extra=["frame_id"]))


def preview_rows(spark: SparkSession, lake_dir: str, n: int = 5) -> DataFrame:
    gold = _gold(spark, lake_dir, extra=["frame_id"])
    return explore.preview(gold, n, order_by=explore.in_lap_order)


def wheel_averages(spark: SparkSession, lake_dir: str) -> DataFrame:
    return features.wheel_averages(_silver(spark, lake_dir, *_wheels(*TEMPERATURES, "tyre_pressure")))


def _laps(spark: SparkSession, lake_dir: str, *fields: str) -> DataFrame:
    return decode.decode_laps(packet_log(spark, lake_dir), list(fields))


def completed_lap_times(spark: SparkSession, lake_dir: str) -> DataFrame:
    return laps_ops.completed_lap_times(_laps(spark, lake_dir, "current_lap_num", "last_lap_time"))


def best_lap_per_session(spark: SparkSession, lake_dir: str) -> DataFrame:
    return laps_ops.best_lap_per_session(completed_lap_times(spark, lake_dir))


def sector_times(spark: SparkSession, lake_dir: str) -> DataFrame:
    times = [f"sector_{n}_time_{part}" for n in ("one", "two") for part in ("sc", "ms")]
    return laps_ops.sector_times(_laps(spark, lake_dir, "sector", *features.LABEL_FIELDS, *times))


def lap_summary(spark: SparkSession, lake_dir: str) -> DataFrame:
    silver = _silver(spark, lake_dir, "speed", "throttle", "brake", *features.LABEL_FIELDS)
    return laps_ops.lap_summary(silver)


def session_summary(spark: SparkSession, lake_dir: str) -> DataFrame:
    return laps_ops.session_summary(_silver(spark, lake_dir, "speed", "current_lap_num"))


def frame_gaps(spark: SparkSession, lake_dir: str) -> DataFrame:
    return laps_ops.frame_gaps(decode.decode_telemetry(packet_log(spark, lake_dir), fields=[]))


def flashback_events(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Flashbacks from the frame counters of complete telemetry packets.

    Only three header columns are needed, so the body is not decoded; the
    narrow frames are stored once because the ordered scan reads them twice.
    """
    log = packet_log(spark, lake_dir)
    frames = decode.decode_body(log, TELEMETRY_PACKET_ID, _frame_only(90), method="native")
    narrow = frames.select("session_uid", "overall_frame_id", "frame_id")
    return laps_ops.flashback_events(stored(narrow))


def tyre_temperature_by_lap(spark: SparkSession, lake_dir: str) -> DataFrame:
    silver = _silver(spark, lake_dir, "current_lap_num", "engine_temp", *_wheels(*TEMPERATURES))
    return dynamics.tyre_temperature_by_lap(silver)


def gear_time_share(spark: SparkSession, lake_dir: str) -> DataFrame:
    return dynamics.gear_time_share(_silver(spark, lake_dir, "current_lap_num", "gear"))


def distance_binned_speed(spark: SparkSession, lake_dir: str) -> DataFrame:
    silver = _silver(spark, lake_dir, "current_lap_num", "speed", "throttle", "brake")
    return dynamics.distance_binned_speed(silver)


def rolling_speed_one_second(spark: SparkSession, lake_dir: str) -> DataFrame:
    return dynamics.rolling_speed_one_second(_silver(spark, lake_dir, "speed", "throttle"))


def braking_zones(spark: SparkSession, lake_dir: str) -> DataFrame:
    return dynamics.braking_zones(_silver(spark, lake_dir, "brake", "current_lap_num"))


def approx_distinct_sessions(spark: SparkSession, lake_dir: str) -> DataFrame:
    headers = decode.decode_headers(packet_log(spark, lake_dir), keep_payload=False)
    return sketches.approx_distinct_sessions(headers)


def approx_speed_quantiles(spark: SparkSession, lake_dir: str) -> DataFrame:
    return sketches.approx_speed_quantiles(_silver(spark, lake_dir, "speed"))


def listener_load_per_minute(spark: SparkSession, lake_dir: str) -> DataFrame:
    return monitoring.listener_load_per_minute(packet_log(spark, lake_dir))


def silver_quality_report(spark: SparkSession, lake_dir: str) -> DataFrame:
    return quality.silver_quality_report(silver_frames(spark, lake_dir), _silver(spark, lake_dir))


def lap_time_regression(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Train on even-digit sessions, predict the lap time of odd-digit ones."""
    return model.lap_time_regression(stored(_gold(spark, lake_dir)))


def lap_time_scoring(spark: SparkSession, lake_dir: str, table: str = "lap_time_predictions") -> DataFrame:
    """Store a trained lap-time model, load it back, score new gold rows and
    store the predictions as a table."""
    gold = stored(_gold(spark, lake_dir))
    train, new_rows = model.split_by_session(gold)
    store = join_path(shared_dir(spark), "models", f"lap_time-{uuid.uuid4().hex[:12]}")
    model.fit_lap_time_model(train).write().overwrite().save(store)
    loaded = PipelineModel.load(store)
    predictions = model.score_laps(loaded, new_rows)
    write_table(predictions, table, path=join_path(shared_dir(spark), "lake", "gold", table), mode="overwrite")
    return read_table(spark, table)


def lap_style_clusters(spark: SparkSession, lake_dir: str) -> DataFrame:
    silver = _silver(spark, lake_dir, "current_lap_num", "speed", "throttle", "brake", "gear")
    return model.lap_style_clusters(silver)


def pit_lane_events(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Pit-lane entries and exits per session from lap-state packets."""
    laps = decode.decode_laps(
        packet_log(spark, lake_dir), ["pit_status", "current_lap_num", "pit_lane_time_in_ms"], method="native"
    )
    narrow = laps.select("session_uid", "overall_frame_id", "pit_status", "current_lap_num", "pit_lane_time_in_ms")
    return laps_ops.pit_lane_events(stored(narrow))


def lap_time_model_metrics(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Test RMSE of the lap-time model next to the training-mean baseline."""
    return model.lap_time_model_metrics(stored(_gold(spark, lake_dir)))


def race_lap_chart(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Position, gap to the leader and lap time of every car on each of its laps."""
    return cars.race_lap_chart(packet_log(spark, lake_dir))


def lap_delta_trace(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Where on the track each car loses time against the fastest of its session."""
    return cars.lap_delta_trace(packet_log(spark, lake_dir))


def telemetry_layout_check(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Which of the two telemetry layouts fits each game version of the log."""
    return cars.telemetry_layout_check(packet_log(spark, lake_dir))
