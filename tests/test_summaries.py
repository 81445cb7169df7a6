"""Lap, session and dynamics summaries against plain-Python versions."""

import math
import os
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from paddock.operators import laps, sequence
from paddock.operators.layouts import HEADER, LAP, SILVER_LAP_FIELDS, TELEMETRY_GAPPED
from paddock.plans import telemetry as jobs
from tests import brute
from tests.conftest import data_dir, read_rows


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def lake(request):
    return data_dir(request.param)


@pytest.fixture(scope="module")
def texts(lake):
    return [r["string"] for r in read_rows(os.path.join(lake, "packet_log.parquet"), ["string"])]


@pytest.fixture(scope="module")
def py_laps(texts):
    return brute.decode(texts, 2, LAP.fields, 79, HEADER.fields)


@pytest.fixture(scope="module")
def py_tel(texts):
    return brute.decode(texts, 6, TELEMETRY_GAPPED.fields, 90, HEADER.fields)


@pytest.fixture(scope="module")
def py_silver(py_tel, py_laps):
    return brute.silver(py_tel, py_laps, SILVER_LAP_FIELDS)


def close(a, b):
    if a is None or b is None:
        return a is b
    if isinstance(a, float) and math.isnan(a):
        return isinstance(b, float) and math.isnan(b)
    return abs(a - b) <= 1e-9 * max(1.0, abs(a), abs(b))


def test_completed_and_best_laps(spark, lake, py_laps):
    reports = defaultdict(Counter)
    for r in py_laps:
        if r["last_lap_time"] > 0:
            reports[(r["session_uid"], r["current_lap_num"] - 1)][r["last_lap_time"]] += 1
    expected = {k: min(c, key=lambda v: (-c[v], v)) for k, c in reports.items()}
    got = {(r["session_uid"], r["lap"]): r for r in jobs.completed_lap_times(spark, lake).collect()}
    assert {k: v["lap_time_ms"] for k, v in got.items()} == expected
    assert all(v["lap_clock"] == brute.clock(v["lap_time_ms"]) for v in got.values())
    best = {r["session_uid"]: r for r in jobs.best_lap_per_session(spark, lake).collect()}
    for session, row in best.items():
        mine = sorted((ms, lap) for (s, lap), ms in expected.items() if s == session)
        assert (row["lap_time_ms"], row["lap"]) == mine[0]
        assert row["laps_completed"] == len(mine)


def test_sector_times(spark, lake, py_laps):
    last = {}
    for r in py_laps:
        key = (r["session_uid"], r["current_lap_num"])
        cand = (r["overall_frame_id"], r["current_lap_time_in_ms"])
        if key not in last or cand > (last[key]["overall_frame_id"], last[key]["current_lap_time_in_ms"]):
            last[key] = r
    got = {(r["session_uid"], r["current_lap_num"]): r for r in jobs.sector_times(spark, lake).collect()}
    assert set(got) == set(last)
    for key, p in last.items():
        row = got[key]
        one = p["sector_one_time_sc"] * 60000 + p["sector_one_time_ms"] if p["sector"] >= 1 else None
        two = p["sector_two_time_sc"] * 60000 + p["sector_two_time_ms"] if p["sector"] >= 2 else None
        assert (row["sector_one_ms"], row["sector_two_ms"], row["last_sector"]) == (one, two, p["sector"])


def test_lap_and_session_summaries(spark, lake, py_silver):
    per_lap = defaultdict(list)
    for r in py_silver:
        per_lap[(r["session_uid"], r["current_lap_num"])].append(r)
    got = {(r["session_uid"], r["current_lap_num"]): r for r in jobs.lap_summary(spark, lake).collect()}
    assert set(got) == set(per_lap)
    for key, rows in per_lap.items():
        g = got[key]
        assert g["samples"] == len(rows)
        assert g["max_speed"] == max(r["speed"] for r in rows)
        assert close(g["avg_speed"], sum(r["speed"] for r in rows) / len(rows))
        assert close(g["time_to_predict"], max(r["current_lap_time_in_ms"] for r in rows) / 1000.0)
    sessions = {r["session_uid"]: r for r in jobs.session_summary(spark, lake).collect()}
    for s in {r["session_uid"] for r in py_silver}:
        rows = [r for r in py_silver if r["session_uid"] == s]
        g = sessions[s]
        assert g["rows"] == len(rows)
        assert g["laps"] == len({r["current_lap_num"] for r in rows})
        assert (g["first_frame"], g["last_frame"]) == (
            min(r["overall_frame_id"] for r in rows), max(r["overall_frame_id"] for r in rows),
        )


def test_frame_gaps(spark, lake, py_tel):
    frames = defaultdict(set)
    for r in py_tel:
        frames[r["session_uid"]].add(r["overall_frame_id"])
    got = {r["session_uid"]: r for r in jobs.frame_gaps(spark, lake).collect()}
    for s, f in frames.items():
        g = got[s]
        assert (g["first_frame"], g["last_frame"], g["frames_seen"]) == (min(f), max(f), len(f))
        assert g["frames_missing"] == max(f) - min(f) + 1 - len(f)


def _py_flashbacks(rows):
    out = set()
    by_session = defaultdict(set)
    for s, ofid, fid in rows:
        by_session[s].add((ofid, fid))
    for s, pts in by_session.items():
        pts = sorted(pts)
        for (_, f0), (o1, f1) in zip(pts, pts[1:]):
            if f1 < f0:
                out.add((s, o1, f0, f1, f0 - f1))
    return out


@pytest.mark.parametrize("width", [2, 5, 4096])
def test_flashbacks_across_buckets(spark, width):
    rng = random.Random(width)
    rows = []
    for s in ("1", "2"):
        frame = 0
        for ofid in range(0, 60):
            frame = frame - rng.randint(1, 5) if rng.random() < 0.15 else frame + 1
            rows.append((s, ofid * 3, max(frame, 0)))
    df = spark.createDataFrame(rows + rows[:7], "session_uid string, overall_frame_id bigint, frame_id bigint")
    frames = df.distinct()
    with_prev = sequence.previous_row(frames, ["session_uid"], "overall_frame_id", ["frame_id"], bucket_width=width)
    got = {
        (r["session_uid"], r["overall_frame_id"], r["prev_frame_id"], r["frame_id"], r["prev_frame_id"] - r["frame_id"])
        for r in with_prev.where(F.col("frame_id") < F.col("prev_frame_id")).collect()
    }
    assert got == _py_flashbacks(rows)
    assert {tuple(r) for r in laps.flashback_events(df).collect()} == _py_flashbacks(rows)


def _py_zones(samples):
    zones = []
    by_session = defaultdict(list)
    for s in samples:
        by_session[s["session_uid"]].append(s)
    for sid, rows in by_session.items():
        rows.sort(key=lambda r: r["overall_frame_id"])
        current = None
        for prev, r in zip([None] + rows[:-1], rows):
            braking = r["brake"] > 0
            opens = braking and (prev is None or not prev["brake"] > 0 or prev["current_lap_num"] != r["current_lap_num"])
            if opens:
                current = [r]
                zones.append((sid, current))
            elif braking and current is not None:
                current.append(r)
            if not braking:
                current = None
    out = set()
    for sid, rows in zones:
        out.add((sid, rows[0]["current_lap_num"], rows[0]["overall_frame_id"], rows[-1]["overall_frame_id"],
                 len(rows), rows[0]["lap_distance_meters"], max(r["brake"] for r in rows)))
    return out


def test_braking_zones_match(spark, lake, py_silver):
    best = {}
    for r in py_silver:
        key = (r["session_uid"], r["overall_frame_id"])
        if key not in best or r["brake"] > best[key]["brake"]:
            best[key] = r
    got = {tuple(r) for r in jobs.braking_zones(spark, lake).collect()}
    assert got == _py_zones(list(best.values()))


@pytest.mark.parametrize("width", [2, 7])
def test_run_starts_small_buckets(spark, width):
    rng = random.Random(width)
    samples = []
    for ofid in range(80):
        samples.append({"session_uid": "9", "overall_frame_id": ofid, "brake": rng.choice([0.0, 0.0, 0.4, 0.9]),
                        "current_lap_num": 1 + ofid // 30, "lap_distance_meters": float(ofid)})
    df = spark.createDataFrame(samples)
    with_prev = sequence.previous_row(df, ["session_uid"], "overall_frame_id", ["brake", "current_lap_num"], width)
    opens = (F.col("brake") > 0) & (
        F.col("prev_brake").isNull() | ~(F.col("prev_brake") > 0) | (F.col("prev_current_lap_num") != F.col("current_lap_num"))
    )
    runs = sequence.run_starts(with_prev.withColumn("_opens", opens), ["session_uid"], "overall_frame_id", "_opens", width)
    got = Counter(r["run_start"] for r in runs.where(F.col("brake") > 0).collect())
    expected = Counter(z[2] for z in _py_zones(samples) for _ in range(z[4]))
    assert got == expected


def test_rolling_one_second_matches(spark, lake, py_silver):
    got = jobs.rolling_speed_one_second(spark, lake).collect()
    by_session = defaultdict(list)
    for r in py_silver:
        by_session[r["session_uid"]].append(r)
    expected = Counter()
    for r in py_silver:
        t = float(r["session_timestamp"])
        window = [w for w in by_session[r["session_uid"]] if t - 1.0 <= float(w["session_timestamp"]) <= t]
        expected[(r["session_uid"], r["frame_id"], r["overall_frame_id"], len(window),
                  round(sum(w["speed"] for w in window) / len(window), 6))] += 1
    assert Counter(
        (r["session_uid"], r["frame_id"], r["overall_frame_id"], r["window_rows"], round(r["rolling_speed"], 6)) for r in got
    ) == expected


def test_trailing_range_with_ties_and_small_width(spark):
    rows = [("a", 0.0, 1.0), ("a", 0.5, 2.0), ("a", 0.5, 3.0), ("a", 1.5, 4.0), ("a", 2.25, 5.0), ("a", 3.0, 6.0)]
    df = spark.createDataFrame(rows, "s string, t float, v double")
    got = {(r["t"], r["v"]): (r["window_rows"], r["mean_v"]) for r in
           sequence.trailing_range_mean(df, ["s"], "t", 1.0, ["v"]).collect()}
    for _, t, v in rows:
        win = [w for _, tt, w in rows if float(t) - 1.0 <= tt <= float(t)]
        assert got[(t, v)][0] == len(win) and close(got[(t, v)][1], sum(win) / len(win))


def test_gear_shares_sum_to_one(spark, lake):
    rows = jobs.gear_time_share(spark, lake).collect()
    totals = defaultdict(float)
    for r in rows:
        totals[(r["session_uid"], r["current_lap_num"])] += r["share"]
    assert all(abs(v - 1.0) < 1e-9 for v in totals.values())


def test_distance_bins(spark, lake, py_silver):
    expected = Counter()
    for r in py_silver:
        d = r["lap_distance_meters"]
        if d is None or math.isnan(d) or math.isinf(d):
            continue
        expected[(r["session_uid"], r["current_lap_num"], math.floor(d / 100))] += 1
    got = {(r["session_uid"], r["current_lap_num"], r["bin"]): r["samples"] for r in jobs.distance_binned_speed(spark, lake).collect()}
    assert got == dict(expected)


def test_tyre_temperatures(spark, lake, py_silver):
    per = defaultdict(list)
    for r in py_silver:
        per[(r["session_uid"], r["current_lap_num"])].append(sum(r[f"brake_temp_{i}"] for i in range(1, 5)) / 4)
    got = {(r["session_uid"], r["current_lap_num"]): r for r in jobs.tyre_temperature_by_lap(spark, lake).collect()}
    for key, values in per.items():
        assert close(got[key]["mean_brake_temp"], sum(values) / len(values))
        assert close(got[key]["max_brake_temp"], max(values))


def test_approximate_distincts_within_bound(spark, lake, texts):
    exact = defaultdict(lambda: (set(), set()))
    for t in texts:
        data = brute.packet_bytes(t)
        if data is None or len(data) < 29:
            continue
        h = brute.read(HEADER.fields, data)
        exact[h["packet_id"]][0].add(h["session_uid"])
        exact[h["packet_id"]][1].add((h["session_uid"], h["frame_id"]))
    for r in jobs.approx_distinct_sessions(spark, lake).collect():
        sessions, frames = exact[r["packet_id"]]
        assert abs(r["sessions"] - len(sessions)) <= max(1, 0.05 * len(sessions))
        assert abs(r["frames"] - len(frames)) <= max(1, 0.05 * len(frames))


def test_speed_quantile_ranks(spark, lake, py_silver):
    speeds = defaultdict(list)
    for r in py_silver:
        speeds[r["session_uid"]].append(r["speed"])
    for r in jobs.approx_speed_quantiles(spark, lake).collect():
        values = sorted(speeds[r["session_uid"]])
        n = len(values)
        for q, name in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75"), (0.99, "p99")):
            lo = sum(v < r[name] for v in values)
            hi = sum(v <= r[name] for v in values)
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def test_listener_load_counts_everything(spark, lake, texts):
    rows = jobs.listener_load_per_minute(spark, lake).collect()
    assert sum(r["rows"] for r in rows) == len(texts)
    assert sum(r["malformed"] for r in rows) == sum(brute.reason(t) is not None for t in texts)
    assert sum(r["payload_chars"] for r in rows) == sum(len(t) for t in texts if t is not None)


def test_wheel_averages(spark, lake, py_silver):
    got = Counter(
        (r["session_uid"], r["frame_id"], round(r["avg_brake_temp"], 6)) for r in jobs.wheel_averages(spark, lake).collect()
    )
    expected = Counter(
        (r["session_uid"], r["frame_id"], round(sum(r[f"brake_temp_{i}"] for i in range(1, 5)) / 4, 6)) for r in py_silver
    )
    assert got == expected


def test_pit_lane_events(spark, lake, py_laps):
    samples = {}
    for r in py_laps:
        key = (r["session_uid"], r["overall_frame_id"])
        cand = (r["pit_status"], r["current_lap_num"], r["pit_lane_time_in_ms"])
        samples[key] = max(samples.get(key, cand), cand)
    expected = set()
    by_session = defaultdict(list)
    for (s, ofid), v in samples.items():
        by_session[s].append((ofid, v))
    for s, rows in by_session.items():
        rows.sort()
        for (_, p), (ofid, c) in zip(rows, rows[1:]):
            if p[0] == 0 and c[0] > 0:
                expected.add((s, ofid, c[1], "pit_entry", c[2]))
            elif p[0] > 0 and c[0] == 0:
                expected.add((s, ofid, c[1], "pit_exit", c[2]))
    got = {tuple(r) for r in jobs.pit_lane_events(spark, lake).collect()}
    assert got == expected


def test_pit_lane_events_on_made_up_laps(spark):
    # Made-up lap-state rows: a car enters the pit lane on lap 3 and leaves
    # on lap 4; one packet is received twice.
    statuses = [0, 0, 1, 2, 2, 1, 0, 0]
    rows = [("s1", 100 + i, 3 if i < 4 else 4, st, 500 * i) for i, st in enumerate(statuses)]
    df = spark.createDataFrame(
        rows + rows[2:3],
        "session_uid string, overall_frame_id bigint, current_lap_num int, pit_status int, pit_lane_time_in_ms int",
    )
    got = sorted(tuple(r) for r in laps.pit_lane_events(df).collect())
    assert got == [("s1", 102, 3, "pit_entry", 1000), ("s1", 106, 4, "pit_exit", 3000)]
