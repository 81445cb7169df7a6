"""Packet jobs on real logs, against the plain-Python versions."""

import base64
import os
import struct
from collections import Counter

import pytest

from paddock.operators import align, decode, explore, features
from paddock.operators.layouts import HEADER, LAP, SILVER_LAP_FIELDS, TELEMETRY_CONTIGUOUS, TELEMETRY_GAPPED
from paddock.plans import telemetry as jobs
from tests import brute
from tests.conftest import read_rows


@pytest.fixture(scope="module", params=["small", "odd"])
def lake(request, small_dir, odd_dir):
    return small_dir if request.param == "small" else odd_dir


@pytest.fixture(scope="module")
def texts(lake):
    return [r["string"] for r in read_rows(os.path.join(lake, "packet_log.parquet"), ["string"])]


@pytest.fixture(scope="module")
def py_silver(texts):
    tel = brute.decode(texts, 6, TELEMETRY_GAPPED.fields, 90, HEADER.fields)
    laps = brute.decode(texts, 2, LAP.fields, 79, HEADER.fields)
    return brute.silver(tel, laps, SILVER_LAP_FIELDS)


def test_headers_match(spark, lake, texts):
    got = jobs.packet_headers(spark, lake).collect()
    expected = []
    for t in texts:
        data = brute.packet_bytes(t)
        if data is not None and len(data) >= 29:
            row = {"string": t}
            row.update(brute.read(HEADER.fields, data))
            expected.append(row)
    cols = ["string"] + HEADER.names
    assert brute.bag(got, cols) == brute.bag(expected, cols)


def test_malformed_plus_decoded_is_whole_log(spark, lake, texts):
    decoded = jobs.decode_drop_malformed(spark, lake).count()
    bad = jobs.malformed_packet_quarantine(spark, lake).collect()
    header_bad = [r for r in bad if r["reason"] != "too_short_body"]
    assert decoded + len(header_bad) == len(texts)
    assert Counter(r["reason"] for r in bad) == Counter(
        brute.reason(t) for t in texts if brute.reason(t) is not None
    )


def test_strict_decode_fails_on_malformed(spark, lake, texts):
    if any(brute.reason(t) is not None for t in texts):
        with pytest.raises(Exception, match="malformed packet"):
            jobs.decode_strict(spark, lake).collect()
    else:
        assert jobs.decode_strict(spark, lake).count() == len(texts)


def test_strict_decode_passes_clean_rows(spark):
    # A made-up header-only packet (type 0) and a made-up corrupted text.
    header = struct.pack("<H5BQfLL2B", 2023, 23, 1, 18, 1, 0, 7, 1.0, 1, 1, 0, 255)
    good = base64.b64encode(header).decode()
    clean = spark.createDataFrame([(good,)], "string string")
    assert decode.decode_headers(clean, on_error="fail").count() == 1
    bad = spark.createDataFrame([(good,), ("@@@",)], "string string")
    with pytest.raises(Exception, match="not_base64"):
        decode.decode_headers(bad, on_error="fail").collect()


@pytest.mark.parametrize("method", ["native", "arrow"])
@pytest.mark.parametrize("layout", ["gapped", "contiguous"])
def test_telemetry_matches(spark, lake, texts, method, layout):
    chosen = TELEMETRY_GAPPED if layout == "gapped" else TELEMETRY_CONTIGUOUS
    log = spark.read.parquet(os.path.join(lake, "packet_log.parquet"))
    got = decode.decode_telemetry(log, layout, method=method).collect()
    expected = brute.decode(texts, 6, chosen.fields, chosen.size, HEADER.fields)
    cols = HEADER.names + chosen.names
    assert brute.bag(got, cols) == brute.bag(expected, cols)


def test_laps_match(spark, lake, texts):
    got = jobs.lap_decode(spark, lake).collect()
    expected = brute.decode(texts, 2, LAP.fields, 79, HEADER.fields)
    cols = HEADER.names + LAP.names
    assert brute.bag(got, cols) == brute.bag(expected, cols)


def test_packet_type_counts_sum_to_headers(spark, lake):
    counts = jobs.packet_type_counts(spark, lake).collect()
    assert [r["packet_id"] for r in counts] == sorted(r["packet_id"] for r in counts)
    assert sum(r["packets"] for r in counts) == jobs.packet_headers(spark, lake).count()


def test_silver_matches(spark, lake, py_silver):
    got = jobs.silver_frames(spark, lake)
    assert got.columns == align.SILVER_COLUMNS
    cols = align.SILVER_COLUMNS
    assert brute.bag(got.collect(), cols) == brute.bag(py_silver, cols)


def test_gold_matches(spark, lake, py_silver):
    got = jobs.gold_features(spark, lake)
    assert got.columns == features.GOLD_COLUMNS
    assert brute.bag(got.collect(), features.GOLD_COLUMNS) == brute.bag(brute.gold(py_silver), features.GOLD_COLUMNS)


def test_label_is_lap_maximum(spark, lake):
    rows = jobs.lap_time_label(spark, lake).collect()
    by_lap = {}
    for r in rows:
        by_lap.setdefault((r["session_uid"], r["current_lap_num"]), set()).add(r["time_to_predict"])
        assert r["time_to_predict"] >= r["current_lap_time_in_sec"]
    assert all(len(v) == 1 for v in by_lap.values())


def test_matched_sessions_equal_silver_sessions(spark, lake, py_silver):
    got = {r["session_uid"] for r in jobs.matched_sessions(spark, lake).collect()}
    assert got == {r["session_uid"] for r in py_silver}


def test_laps_per_session(spark, lake, py_silver):
    expected = {}
    for r in py_silver:
        expected.setdefault(r["session_uid"], set()).add(r["current_lap_num"])
    got = {r["session_uid"]: r["laps"] for r in jobs.laps_per_session(spark, lake).collect()}
    assert got == {k: len(v) for k, v in expected.items()}


def test_timeline_and_per_second_counts(spark, lake, py_silver):
    counts = Counter(r["session_uid"] for r in py_silver)
    if not counts:
        pytest.skip("no silver rows")
    top = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[0][0]
    timeline = jobs.session_timeline(spark, lake).collect()
    assert len(timeline) == counts[top]
    assert all(r["session_uid"] == top for r in timeline)
    expected_clock = Counter(
        brute.session_clock(r["session_timestamp"]) for r in py_silver if r["session_uid"] == top
    )
    assert Counter(r["overall_session_time"] for r in timeline) == expected_clock
    per_second = jobs.samples_per_second(spark, lake).collect()
    assert sum(r["samples"] for r in per_second) == len(timeline)
    keys = [(r["current_lap_num"], r["second"]) for r in per_second]
    assert keys == sorted(keys)


def test_lap_order_is_total_order(spark, lake):
    rows = jobs.lap_order(spark, lake).collect()
    keys = [(r["session_uid"], r["current_lap_num"], r["current_lap_time_in_sec"], r["frame_id"]) for r in rows]
    assert keys == sorted(keys)
    top = jobs.preview_rows(spark, lake).collect()
    assert [tuple(r) for r in top] == [tuple(r) for r in rows[:5]]


def test_lap_trace_keeps_earliest_sample(spark, lake, py_silver):
    best = {}
    for r in py_silver:
        clock = brute.clock(r["current_lap_time_in_ms"])
        key = (r["session_uid"], r["current_lap_num"], clock[:8])
        cand = (r["current_lap_time_in_ms"], r["frame_id"], r["lap_distance_meters"])
        if key not in best or cand < best[key]:
            best[key] = cand
    got = {
        (r["session_uid"], r["lap_number"], r["second"]): r["lap_time"]
        for r in jobs.lap_trace_per_second(spark, lake).collect()
    }
    assert got == {k: brute.clock(v[0]) for k, v in best.items()}


def test_header_decode_has_no_python_stage(spark, small_dir):
    plan = jobs.packet_headers(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
    assert "ReadSchema: struct<string:string>" in _formatted(jobs.packet_headers(spark, small_dir))


def test_gold_has_no_global_sort(spark, small_dir):
    text = _formatted(jobs.gold_features(spark, small_dir))
    assert "Sort [" not in text or "SortMergeJoin" in text
    assert "RangePartitioning" not in text


def _formatted(df):
    return df._jdf.queryExecution().explainString(
        df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    )


def test_unmatched_frames_partition_the_frames(spark, lake, texts):
    tel = {(r["session_uid"], r["frame_id"]) for r in brute.decode(texts, 6, (), 90, HEADER.fields)}
    laps = {(r["session_uid"], r["frame_id"]) for r in brute.decode(texts, 2, (), 79, HEADER.fields)}
    got = {r["session_uid"]: r for r in jobs.unmatched_frames(spark, lake).collect()}
    for session in {s for s, _ in tel | laps}:
        t = {f for s, f in tel if s == session}
        lp = {f for s, f in laps if s == session}
        row = got[session]
        assert (row["telemetry_only"], row["lap_only"], row["matched"]) == (len(t - lp), len(lp - t), len(t & lp))


def test_duplicate_keys(spark, lake, texts):
    groups = {}
    for t in texts:
        data = brute.packet_bytes(t)
        if data is None or len(data) < 29 or data[6] not in (2, 6):
            continue
        h = brute.read(HEADER.fields, data)
        groups.setdefault((h["session_uid"], h["frame_id"], h["packet_id"]), []).append(data)
    expected = {k: (len(v), len(set(v))) for k, v in groups.items() if len(v) > 1}
    got = {
        (r["session_uid"], r["frame_id"], r["packet_id"]): (r["copies"], r["distinct_payloads"])
        for r in jobs.duplicate_frame_keys(spark, lake).collect()
    }
    assert got == expected


def test_lap_progress_columns(spark, lake, py_silver):
    got = jobs.lap_progress(spark, lake)
    assert got.columns == [
        "session_uid", "speed", "brake", "throttle", "session_time", "lap_number", "lap_time_sec", "percentage_completed",
    ]
    assert got.count() == len(py_silver)


def test_packet_count_includes_everything(spark, lake, texts):
    assert jobs.packet_count(spark, lake).first()["packets"] == len(texts)
    assert explore.packet_count(spark.read.parquet(os.path.join(lake, "packet_log.parquet"))).count() == 1


def test_ordered_filter_keeps_nan(spark):
    df = spark.createDataFrame([(-0.5,), (0.0,), (float("nan"),), (None,)], "lap_distance_meters float")
    kept = [r[0] for r in align.on_track(df).collect()]
    assert len(kept) == 2 and 0.0 in kept and any(v != v for v in kept)
